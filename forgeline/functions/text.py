"""Text expressions for keys, previews and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker appended to values cut for display.
TRUNCATION_MARKER = "... (truncated)"
# Longest value shown in full by table previews.
PREVIEW_WIDTH = 120


def surrogate_key(name: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text: unsalted, no case folding."""
    return F.md5(name.cast("binary"))


def text_prefix(text: Column, n: int) -> Column:
    """The first ``n`` code points (all of a shorter text; NULL stays NULL)."""
    return F.substring(text, 1, n)


def truncate_value(text: Column, n: int = PREVIEW_WIDTH, marker: str = TRUNCATION_MARKER) -> Column:
    """Cut text longer than ``n`` code points and append ``marker``."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit(marker))).otherwise(text)


def fold_name(name: Column) -> Column:
    """Name without surrounding white space (any Unicode white space), in lower case.

    Lower-casing uses the Unicode default mapping of the JVM, without any
    other normalisation.
    """
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
