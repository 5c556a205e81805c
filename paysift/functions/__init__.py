"""Column expressions shared by the operators."""

from paysift.functions.parsing import (
    lenient_double,
    lenient_int,
    strict_datetime,
    trim_controls,
)

__all__ = ["lenient_double", "lenient_int", "strict_datetime", "trim_controls"]
