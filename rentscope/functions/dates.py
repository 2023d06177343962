"""Date expressions for reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.text import col_


def reporting_period(c: "str | Column") -> Column:
    """First day of the reporting month of a survey date.

    Days after the 15th belong to the next month (2022-07-16 -> 2022-08-01,
    2021-12-16 -> 2022-01-01).
    """
    d = col_(c)
    return F.trunc(F.add_months(d, F.when(F.dayofmonth(d) > 15, 1).otherwise(0)), "MM")


def quarter_of(c: "str | Column") -> Column:
    """Quarter number ceil(month / 3) of a date."""
    return F.ceil(F.month(col_(c)) / 3).cast("int")


def round2(c: "str | Column") -> Column:
    """Round to 2 decimals, ties to even on the binary value (rint(x*100)/100)."""
    return F.rint(col_(c) * 100) / 100
