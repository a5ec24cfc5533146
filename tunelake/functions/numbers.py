"""Predicates and formatting for floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is infinite or NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def format_decimal(value: Column) -> Column:
    """Format a double as the shortest string with at least one decimal place and no exponent: 41.25, -87.0, 0.0005."""
    text = value.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(text, r"^-|\.|0*E.*", "")
    negative_exp_text = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded_digits = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    positive_exp_text = F.overlay(padded_digits, F.lit("."), exponent + 2, 0)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(
        text.contains("E"),
        F.concat(
            sign, F.when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
        ),
    ).otherwise(text)
