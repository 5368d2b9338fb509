"""Bronze logs whose rows can be taken out or changed.

A stored log keeps the rows of each UTC load day apart, so changing rows writes
only their days anew.  It is a versioned table: readers see the log before or
after a change, never in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.operators.versions import Part, VersionedTable, in_file
from forgeline.sources.tables import ENVELOPE_COLUMNS

#: What names a stored row.
PLACE = ("file", "place")


def load_day() -> Column:
    return F.to_date("ingested_at").cast("string")


class StoredLog(VersionedTable):
    """A log of ``(repo_name, ingested_at, raw_payload)`` at ``path``."""

    def append(self, rows: DataFrame) -> "StoredLog":
        """Add rows; the first ones make the log."""
        rows = rows.select(*ENVELOPE_COLUMNS)
        old = self.current() if self.exists() else None
        written = self.write(rows, load_day())
        self.commit(rows.schema, [*(old.parts if old else ()), *written], old.notes if old else None, after=old.number if old else 0)
        return self

    def placed(self, keep=lambda part: True) -> DataFrame:
        """The rows with the file and the place in it that hold them."""
        return self.read(keep=keep).select(*ENVELOPE_COLUMNS, *in_file())

    def replace_days(self, days: set[str], rows: DataFrame) -> None:
        """Make ``rows`` all that the log holds of ``days``."""
        version = self.current()
        written = self.write(rows.select(*ENVELOPE_COLUMNS), load_day())
        self.commit(version.schema, [*(p for p in version.parts if p.name not in days), *written], version.notes, after=version.number)

    def remove_days(self, days: set[str]) -> None:
        """Take all rows of ``days`` out; nothing is written anew."""
        version = self.current()
        self.commit(version.schema, [p for p in version.parts if p.name not in days], version.notes, after=version.number)


def label(part: Part) -> str:
    return f"{part.run}/{part.name}"
