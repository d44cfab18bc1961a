"""Numeric column expressions shared across operators."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum `value` over the rows matching `condition`, or return 0 if none match."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def argmax_label(label: Column | str, score: Column) -> Column:
    """Aggregate function: return the label with the highest non-null score, breaking ties by smallest label."""
    return F.min(
        F.when(
            score.isNotNull(),
            F.named_struct(F.lit("loss"), -score, F.lit("label"), label),
        )
    )["label"]


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, divisor)


def digit_count(count: Column) -> Column:
    """Return the number of decimal digits in a count, or 0 if the count is zero or null."""
    return F.when(count > 0, F.length(count.cast("string"))).otherwise(0)


def decade_of(year: Column) -> Column:
    return year - F.pmod(year, F.lit(10))


def array_literal(values: np.ndarray) -> Column:
    """Build a single literal from a small vector or matrix. `lit` would make one JVM call per element."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)
