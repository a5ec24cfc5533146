"""Read CSV files with an explicit schema, retaining malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.schemas import Columns, to_ddl

# A record ends at the first unquoted line break; an opening quote is only recognised at the start of a field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

# Reject suffixed and hexadecimal forms, such as 7f and 0x1p3, which Java would otherwise parse as numbers.
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}


def read_csv_files(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read and parse the CSV files at ``path`` (a file, directory or glob). Each file must fit in a single task.

    Files are read whole because Spark's own CSV reader rewrites the line breaks inside quoted fields.
    """
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", F.col("value").alias("content")
    )
    return parse_csv_contents(files_df, schema)


def parse_csv_contents(df: DataFrame, schema: Columns) -> DataFrame:
    """Parse ``content`` into one row per non-empty record, skipping the header and keeping ``file_name``.

    Fields are matched to the schema by position; empty fields and invalid numbers become null.
    ``misfit`` holds the raw record if it has the wrong number of fields. Records are rebalanced
    before parsing so that a single large file is processed in parallel.
    """
    text = F.regexp_replace("content", r"^\x{FEFF}?(?:\r?\n)*+", "")
    string_schema = to_ddl(dict.fromkeys([*schema, "misfit"], "string"))
    return (
        df.select(
            "file_name",
            F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))).alias(
                "position", "record"
            ),
        )
        .filter("position > 0 AND record <> ''")
        .hint("rebalance")
        .select(
            "file_name",
            F.inline(F.array(F.from_csv("record", string_schema, _CSV_OPTIONS))),
        )
        .select(
            "file_name",
            *(_cast_field(name, dtype) for name, dtype in schema.items()),
            "misfit",
        )
    )


def _cast_field(name: str, dtype: str) -> Column:
    field = F.col(name)
    return F.when(
        field.rlike(_DECIMAL_PATTERN) if dtype == "double" else field != "",
        field.try_cast(dtype),
    ).alias(name)
