"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side, code-generated)."""

from payerlens.functions.columns import (
    age_on,
    as_date,
    code_key,
    half_up_mean,
    ndc_key,
    trailing_year_start,
    year_end,
    year_start,
)

__all__ = ["age_on", "as_date", "code_key", "half_up_mean", "ndc_key", "trailing_year_start", "year_end", "year_start"]
