"""Date and time parsing, keys and fiscal periods.

Timestamps are wall-clock values without a zone (``timestamp_ntz``); listing
posting times are written in UTC with a literal ``Z``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from estateflow.functions._util import ColumnLike, as_col
from estateflow.functions.text import UNICODE_WS, strip_unicode

POSTED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
POSSESSION_FORMAT = "MMM, yyyy"
# Anchor date of the historical export: relative posting times count back from it.
HISTORY_ANCHOR = dt.datetime(2021, 6, 12, 0, 0, 0)
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parse_posted(c: ColumnLike) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC wall-clock timestamp; anything else NULL.

    The text is parsed straight into a timestamp without zone, so the session
    time zone cannot shift it; a lenient parse guards the strict one.
    """
    s = as_col(c)
    return F.when(F.try_to_timestamp(s, F.lit(POSTED_FORMAT)).isNotNull(),
                  F.to_timestamp_ntz(s, F.lit(POSTED_FORMAT)))


def parse_possession(c: ColumnLike, posted: ColumnLike) -> Column:
    """``Mar, 2026`` gives 2026-03-01; NULL text gives the posted date's date."""
    s = as_col(c)
    return F.when(s.isNotNull(), F.try_to_date(s, POSSESSION_FORMAT)).otherwise(
        F.to_date(as_col(posted))
    )


def resolve_relative_time(c: ColumnLike, anchor: dt.datetime = HISTORY_ANCHOR) -> Column:
    """``n unit ago`` counted back from the anchor; anything else is the anchor.

    The text must split on white space into exactly three words: an integer, a
    unit starting (in any case) with second, minute, hour, day, month or year,
    and ``ago``. Months and years keep the day of month, clamped to month end.
    Weeks, ``a month ago``, NULL and spans of more than 2,000 years give the
    anchor.
    """
    words = F.split(strip_unicode(as_col(c)), rf"(?U){UNICODE_WS}+", -1)
    n = F.get(words, 0).try_cast("int")
    unit = F.lower(F.get(words, 1))
    shaped = (F.size(words) == 3) & (F.get(words, 2) == "ago") & n.isNotNull() \
        & F.get(words, 0).rlike(r"^[+-]?[0-9]+$")
    base = ntz_literal(anchor)
    zero = F.lit(0)

    def back(years=zero, months=zero, days=zero, hours=zero, mins=zero, secs=zero):
        return base - F.make_interval(years, months, zero, days, hours, mins, secs)

    def within(most: int) -> Column:
        return n.between(-most, most)

    resolved = (
        F.when(unit.startswith("second"), back(secs=n))
        .when(unit.startswith("minute") & within(1_051_200_000), back(mins=n))
        .when(unit.startswith("hour") & within(17_520_000), back(hours=n))
        .when(unit.startswith("day") & within(730_000), back(days=n))
        .when(unit.startswith("month") & within(24_000), back(months=n))
        .when(unit.startswith("year") & within(2_000), back(years=n))
    )
    return F.when(shaped, F.coalesce(resolved, base)).otherwise(base)


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal; built from text, so neither the Python
    process nor the session time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def format_millis(c: ColumnLike) -> Column:
    return F.date_format(as_col(c), MILLIS_FORMAT)


def date_key(c: ColumnLike) -> Column:
    """``yyyyMMdd`` as an integer; NULL stays NULL."""
    return F.date_format(as_col(c), "yyyyMMdd").cast("int")


def fiscal_year(c: ColumnLike) -> Column:
    """Fiscal years start in April: the year of the latest April 1st."""
    return F.year(F.add_months(F.to_date(as_col(c)), -3))


def fiscal_quarter(c: ColumnLike) -> Column:
    """April to June is quarter 1."""
    return F.quarter(F.add_months(F.to_date(as_col(c)), -3))
