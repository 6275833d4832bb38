"""Column expressions shared by every model.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from storewise.functions.casting import guarded, guarded_text, strict
from storewise.functions.exact import ratio, times_power_of_ten
from storewise.functions.timespan import (
    as_midnight,
    month_start,
    whole_days,
    whole_hours,
    whole_months,
)

__all__ = [
    "as_midnight",
    "guarded",
    "guarded_text",
    "month_start",
    "ratio",
    "strict",
    "times_power_of_ten",
    "whole_days",
    "whole_hours",
    "whole_months",
]
