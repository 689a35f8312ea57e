"""Reading the producers' zone-less timestamp text.

Producers write ISO-like text without a zone; some rows carry an offset, a space in
place of 'T', only a date, or junk.  Text without an offset means UTC.  These helpers
parse with regular expressions and `try_` casts, so a bad value gives null instead of
failing the job under ANSI mode.  They assume a UTC session time zone, which every
job in this package sets.
"""

from pyspark.sql import Column, functions as F

# yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction, optional offset.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(text) -> Column:
    """The instant a full date-time text denotes (UTC when it has no offset); else null.

    Date-only text, junk and impossible dates give null.
    """
    t = _c(text)
    return F.when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp"))


def text_date(text) -> Column:
    """The calendar date as written in the text (before any offset is applied).

    Accepts a date alone or followed by a readable time; anything else is null.
    """
    t = _c(text)
    d = F.substring(t, 1, 10).try_cast("date")
    return (F.when(t.rlike(DATE_ONLY_PATTERN), d)
            .when(event_time(t).isNotNull(), d))


def transaction_hour(text) -> Column:
    """Silver's hour: 12 unless the text contains 'T'; then the UTC hour of the instant, or null."""
    t = _c(text)
    return F.when(t.contains("T"), F.hour(event_time(t))).otherwise(F.lit(12))
