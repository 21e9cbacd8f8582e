"""Parsing of local wall-clock times and days, as Spark column expressions.

Stored times are text written by several tools over the years. A text is a
valid time when, trimmed of surrounding white space, it has the form
``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DD HH:MM:SS`` (a ``T`` may stand for the
space) and names a real calendar time with the hour 00 to 23. Everything else,
such as ``2019-02-30 07:00:00`` or ``2020-06-15 24:00:00``, is invalid.
Times carry no zone, so they become ``TIMESTAMP_NTZ``: day boundaries then do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid local time, white space around it allowed; the calendar check is the cast.
LOCAL_TIME_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\s*$"
# Shape of a valid day text, as in the daily arrays of an archive answer.
LOCAL_DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"
# White space characters trimmed from both ends of a text (Java's \\s set).
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without leading or trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def local_time(c: Column | str) -> Column:
    """The valid local time a text names, as TIMESTAMP_NTZ, else null.

    One regular expression checks the shape; Spark's cast then trims the
    surrounding white space, accepts the ``T`` and rejects impossible dates
    and hours, so the text is scanned by one pattern per row only.
    """
    c = _col(c)
    return F.when(c.rlike(LOCAL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def local_date(c: Column | str) -> Column:
    """The real calendar day a ``YYYY-MM-DD`` text names, else null."""
    c = _col(c)
    return F.when(c.rlike(LOCAL_DATE_PATTERN), c.try_cast("date"))


def is_blank(c: Column | str) -> Column:
    """True when a text is null or holds only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def clock_time(c: Column | str) -> Column:
    """``HH:MM`` of a full ``YYYY-MM-DDTHH:MM`` text; null when unreadable.

    Taken from the wall-clock time's own text, so no session time zone applies.
    """
    return F.substring(local_time(c).cast("string"), 12, 5)
