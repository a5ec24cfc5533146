"""Name-based access to the warehouse tables used by jobs and reports."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.combine import union_topics
from tunelake.plans.loads import filter_by_min_age
from tunelake.plans.monitoring.series import METRIC_HISTORY
from tunelake.plans.staging.bronze import bronze_table
from tunelake.plans.staging.landing import RAW_MESSAGES
from tunelake.plans.staging.lookups import LOOKUPS, lookup_table
from tunelake.plans.staging.tables import staging_table
from tunelake.plans.warehouse.models import FACT_STREAMS, MODELS, WIDE_STREAMS
from tunelake.schemas import TOPICS, TOPIC_NAMES
from tunelake.sinks.tables import Warehouse, parse_partition_date

# Layers that store events: staging keeps every ingested row, while bronze is deduplicated.
EVENT_LAYERS = {"staging": staging_table, "bronze": bronze_table}

_DATE_PARTITIONED_TABLES = {
    *TOPIC_NAMES,
    FACT_STREAMS.name,
    WIDE_STREAMS.name,
    METRIC_HISTORY.name,
    RAW_MESSAGES.name,
}


class StoredTables(Mapping[str, DataFrame]):
    """Lazy mapping of table names to DataFrames. ``events`` is the union of the three event tables.

    ``since`` and ``until`` are inclusive UTC dates used to prune date-partitioned tables.
    Partition directories outside that range are not listed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str = "staging",
        since: datetime.date | None = None,
        until: datetime.date | None = None,
    ):
        event_specs = map(EVENT_LAYERS[layer], TOPICS)
        model_specs = (model.table for model in MODELS)
        specs = [
            *event_specs,
            *map(lookup_table, LOOKUPS),
            *model_specs,
            METRIC_HISTORY,
            RAW_MESSAGES,
        ]
        self._tables = {spec.name: warehouse.table(spec) for spec in specs}
        self._since, self._until = since, until
        self._layer = layer

    def __getitem__(self, name: str) -> DataFrame:
        if name == "events":
            return union_topics({topic: self[topic] for topic in TOPIC_NAMES})
        table = self._tables[name].required()
        should_prune = name in _DATE_PARTITIONED_TABLES and (self._since or self._until)
        df = table.scan(
            list(filter(self._is_wanted, table.partitions())) if should_prune else None
        )
        if name in TOPIC_NAMES and self._layer == "bronze":
            # Derive the calendar columns from event_date so filters on them prune partitions, as in staging.
            df = df.withColumns(
                {
                    part: F.expr(f"{part}(event_date)")
                    for part in ("year", "month", "day")
                }
            )
        return df.select(*table.spec.columns)

    def for_load(self, name: str, settle_seconds: float) -> tuple[DataFrame, DataFrame]:
        """Return rows at least ``settle_seconds`` old and the receipts of deliveries they are guaranteed to include."""
        receipts = self._tables[name].receipts()
        return filter_by_min_age(self[name], settle_seconds), receipts

    def _is_wanted(self, partition: str) -> bool:
        day = parse_partition_date(partition)
        return day is not None and (self._since or day) <= day <= (self._until or day)

    def __iter__(self) -> Iterator[str]:
        return (name for name, table in self._tables.items() if table.exists())

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def publish(self) -> None:
        """Register the non-empty tables as SQL views in the session catalog."""
        for table in self._tables.values():
            if table.partitions():
                table.publish()
