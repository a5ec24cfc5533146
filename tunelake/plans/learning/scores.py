"""Held-out evaluation metrics for all models, stored in one table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.combine import create_single_row_df
from tunelake.schemas import columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_value

log = logging.getLogger(__name__)

MODEL_SCORES = TableSpec(
    "serving",
    "model_scores",
    columns("model string, measure string, value double"),
    by_value(model="string"),
)


def report_scores(
    warehouse: Warehouse, model_name: str, scores: DataFrame
) -> dict[str, float | None]:
    """Store and log a model's scores, given as one row with a column per metric."""
    metrics = scores.first().asDict()
    wide_df = create_single_row_df(
        warehouse.spark,
        **{name: F.lit(value).cast("double") for name, value in metrics.items()},
    )
    long_df = wide_df.withColumn("model", F.lit(model_name)).unpivot(
        "model", None, "measure", "value"
    )
    warehouse.table(MODEL_SCORES).replace(long_df, partitions=())
    log.info("%s: %s", model_name, metrics)
    return metrics
