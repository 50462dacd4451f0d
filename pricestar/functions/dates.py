"""Date expressions.

A feed date is ``YYYY-MM-DD``, optionally followed by a space or ``T`` and a time
of day ``HH:MM`` or ``HH:MM:SS`` with an optional fraction.  Its *day* is the
calendar date; the time is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricestar.functions.text import is_missing

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """The day of a feed date, or null when the text is not a valid date."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def as_feed_date(c: Column | str, date_format: str) -> Column:
    """A date written in another form, such as ``dd/MM/yyyy``, as a feed date; a time of day after it stays.

    ``date_format`` is a Spark date pattern as wide as the dates it stands for.  Text that doesn't fit it is
    marked, so it counts as unreadable even if it is a feed date already; missing values stay as they are.
    """
    c, width = _col(c), len(date_format)
    day = F.try_to_date(F.substring(c, 1, width), date_format)
    return (F.when(is_missing(c), c)
            .when(day.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.substring(c, width + 1, 1 << 30)))
            .otherwise(F.concat(F.lit(f"not {date_format}: "), c)))


def is_valid_date(c: Column | str) -> Column:
    """True for a readable feed date on a real calendar day."""
    return parse_day(c).isNotNull()


def day_of(c: Column | str) -> Column:
    """The day of a feed date; an unreadable date fails the query.

    Used where a load must stop rather than lose rows, so the error is raised by
    the executor that meets the bad value.
    """
    c = _col(c)
    error = F.raise_error(F.concat(F.lit("unreadable feed date: "), F.coalesce(c, F.lit("NULL"))))
    return F.coalesce(parse_day(c), error.cast("date"))
