"""Column helpers used across the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | Column | None


def as_date(value: DateLike) -> Column:
    """A date column from a literal date, an ISO string, a column, or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def trailing_year_start(as_of: DateLike) -> Column:
    """``as_of`` minus one calendar year; 29 February maps to 28 February."""
    return F.add_months(as_date(as_of), -12)


def year_start(year: int | Column) -> Column:
    return F.make_date(F.lit(year) if isinstance(year, int) else year, F.lit(1), F.lit(1))


def year_end(year: int | Column) -> Column:
    return F.make_date(F.lit(year) if isinstance(year, int) else year, F.lit(12), F.lit(31))


def ndc_key(c: Column | str) -> Column:
    """NDC code with dashes removed, the join key between fills, the formulary and code sets."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "-", "")


def code_key(c: Column | str) -> Column:
    """Diagnosis or procedure code trimmed and upper-cased for matching against code sets."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def half_up_mean(c: Column | str, scale: int, precision: int = 14) -> Column:
    """Mean of a decimal column rounded half up to ``scale`` places.

    Computed from the exact decimal sum and the count, so the result does not
    depend on an intermediate rounding of the average.  NULL when no value.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col).cast("decimal(20,0)")
    return F.round(F.try_divide(F.sum(col), F.nullif(n, F.lit(0).cast("decimal(20,0)"))), scale).cast(
        f"decimal({precision},{scale})"
    )


def age_on(dob: Column | str, on: Column | str) -> Column:
    """Whole years from ``dob`` to ``on`` (the birthday itself counts as reached)."""
    d = F.col(dob) if isinstance(dob, str) else dob
    o = F.col(on) if isinstance(on, str) else on
    before_birthday = (F.month(o) < F.month(d)) | ((F.month(o) == F.month(d)) & (F.dayofmonth(o) < F.dayofmonth(d)))
    return (F.year(o) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")
