"""Date helpers: publication dates and calendar-month join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def publication_date(fiscal_year_end) -> Column:
    """Last day of the month three months after the fiscal year-end's month.

    2019-11-30 -> 2020-02-29, 2021-01-01 -> 2021-04-30.  Accounts are assumed
    public by then, so prices of that month are the first ones that can
    reflect them.
    """
    return F.last_day(F.add_months(_c(fiscal_year_end), 3))


def month_key(d) -> Column:
    """First day of the date's calendar month, used as an equi-join key."""
    return F.trunc(_c(d), "month")
