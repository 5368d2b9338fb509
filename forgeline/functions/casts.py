"""Casts that never fail.

Spark runs in ANSI mode, where a bad ``cast`` raises.  Payload values are
dirty, so every typed staging column goes through these guarded casts, which
turn anything outside the accepted grammar into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer, nothing else (no fraction, exponent, suffix or space).
# ``\z`` is the very end of the text; ``$`` would also match before a final newline.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A full date, optionally followed by a time with optional fraction and a
# 'Z' or numeric UTC offset.  Text without an offset is read as UTC.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def safe_long(text: Column) -> Column:
    """Field text as a long when it is a signed decimal integer, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def safe_timestamp(text: Column) -> Column:
    """Field text as a UTC instant when it follows TIMESTAMP_PATTERN, else NULL.

    Impossible dates such as month 13 also give NULL.  A time without seconds
    gets ``:00``, and text without an offset gets an explicit 'Z', so the
    result never depends on the session time zone.  One regular-expression
    match validates the text; the rest are plain string tests.
    """
    has_time = F.instr(text, ":") > 0
    # "yyyy-MM-ddTHH:mm" is 16 characters; seconds follow only when a ':' comes next.
    no_seconds = has_time & (F.substring(text, 17, 1) != ":")
    full = F.when(
        no_seconds, F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 64))
    ).otherwise(text)
    has_zone = has_time & (text.endswith("Z") | text.rlike(r"[+-][0-9]{2}(:?[0-9]{2})?\z"))
    with_zone = (
        F.when(has_zone, full)
        .when(has_time, F.concat(full, F.lit("Z")))
        .otherwise(F.concat(text, F.lit("T00:00:00Z")))
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))
