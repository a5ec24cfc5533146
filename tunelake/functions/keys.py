"""Surrogate key generation for warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator and null placeholder must match the key format of existing warehouses.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Concatenate the columns as strings and return the MD5 hash as 32 hex digits."""
    string_columns = [
        F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *string_columns))
