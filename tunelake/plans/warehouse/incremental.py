"""Copies of the location, user and fact tables, updated incrementally between daily refreshes.

They use a separate schema, INTRADAY, so a refresh never puts a table out of sync with its high-water
mark. After every load, each table matches a full build over the plays staged so far. A load only
reprocesses the users it contains, starting from each user's earliest new play. An index of each
user's active days determines which staging partitions to read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import (
    cached,
    materialize_with_metrics,
    release_materialized,
    run_concurrently,
)
from tunelake.operators.combine import semi_join, anti_join
from tunelake.plans.loads import (
    IncrementalLoad,
    get_high_water_mark,
    filter_by_days,
    run_incremental_load,
    filter_staged_after,
)
from tunelake.plans.warehouse import dimensions, facts, users
from tunelake.plans.warehouse.models import DIM_LOCATIONS, DIM_USERS, FACT_STREAMS
from tunelake.schemas import columns
from tunelake.sinks.changes import AggregateSpec, KeyedSpec
from tunelake.sinks.tables import TableSpec, Warehouse, by_month, by_value

_USER_DAY_COLUMNS = columns("user_id bigint, event_date date")


def _deduplicate_locations(places: DataFrame) -> DataFrame:
    return places.groupBy(places.drop("processed_time").columns).agg(
        F.max("processed_time").alias("processed_time")
    )


LOCATIONS = AggregateSpec(
    "intraday",
    DIM_LOCATIONS.name,
    DIM_LOCATIONS.table.columns,
    fold=_deduplicate_locations,
)
USERS = KeyedSpec(
    "intraday",
    DIM_USERS.name,
    DIM_USERS.table.columns | {"first_seen": "timestamp"},
    key=("user_id",),
)
FACTS = KeyedSpec(
    "intraday",
    FACT_STREAMS.name,
    FACT_STREAMS.table.columns | _USER_DAY_COLUMNS,
    by_value(event_date="date"),
    key=tuple(_USER_DAY_COLUMNS),
)
ACTIVE_DAYS = TableSpec(
    "intraday", "active_days", _USER_DAY_COLUMNS, by_month("event_date")
)


def update_locations(
    warehouse: Warehouse, listen_events: DataFrame, state_codes: DataFrame
) -> None:
    """Upsert locations from plays staged after the dimension's high-water mark (its latest ``processed_time``)."""
    table = warehouse.table(LOCATIONS)
    table.merge(
        dimensions.dim_locations(
            filter_staged_after(listen_events, get_high_water_mark(table)), state_codes
        )
    )


def update_users(
    warehouse: Warehouse, listen_events: DataFrame, receipts: DataFrame | None = None
) -> bool:
    """Rebuild the history of users with newly staged plays. Return whether there were any."""

    def process_load(load: IncrementalLoad) -> None:
        with _LoadScope(warehouse, load) as scope:
            scope.rewrite_histories()

    return run_incremental_load(
        warehouse, USERS.name, listen_events, process_load, receipts
    )


def update_facts(
    warehouse: Warehouse,
    listen_events: DataFrame,
    static_tables: Mapping[str, DataFrame],
    receipts: DataFrame | None = None,
) -> bool:
    """Update the user and location dimensions, then upsert new and restated facts for the affected users.

    ``static_tables`` holds state_codes, dim_datetime, dim_artists and dim_songs. A play can only change its
    user's validity periods from its own date onward, so earlier facts and other users' facts are untouched.
    """

    def process_load(load: IncrementalLoad) -> None:
        locations = dimensions.dim_locations(load.new, static_tables["state_codes"])
        with _LoadScope(warehouse, load) as scope, cached(
            scope.plays.select(*facts.PLAY_COLUMNS)
        ) as plays:
            run_concurrently(
                warehouse.spark,
                scope.rewrite_histories,
                lambda: warehouse.table(LOCATIONS).merge(locations),
            )
            restated_facts = facts.fact_streams(
                plays,
                dim_datetime=static_tables["dim_datetime"],
                dim_users=warehouse.table(USERS).read(),
                dim_locations=warehouse.table(LOCATIONS).read(),
                dim_artists=static_tables["dim_artists"],
                dim_songs=static_tables["dim_songs"],
            )
            warehouse.table(FACTS).upsert(
                restated_facts.withColumn("event_date", F.to_date("ts"))
            )

    return run_incremental_load(
        warehouse, FACTS.name, listen_events, process_load, receipts
    )


class _LoadScope:
    """The users affected by a load, and their ``plays`` from each user's earliest date in the load onward."""

    def __init__(self, warehouse: Warehouse, load: IncrementalLoad):
        self._warehouse = warehouse
        new_days, metrics = materialize_with_metrics(
            load.new.groupBy("user_id", F.to_date("ts").alias("event_date")).agg(
                F.min("ts").alias("since")
            ),
            earliest=F.unix_date(F.min("event_date")),
        )
        # Per user, the earliest timestamp from which their history may change, or null if it can't change.
        self._affected = new_days.groupBy(F.col("user_id").alias("affected")).agg(
            F.min("since").alias("since")
        )

        index = warehouse.table(ACTIVE_DAYS)
        first_month = F.trunc(
            F.date_from_unix_date(F.lit(metrics["earliest"])), "month"
        )
        recent_days = (
            index.scan()
            .filter(F.col("month") >= first_month)
            .select(*_USER_DAY_COLUMNS)
        )
        indexed_days = self._of_affected(
            recent_days, F.col("event_date") >= F.to_date("since")
        )
        unindexed_days = anti_join(
            new_days.select(*_USER_DAY_COLUMNS), indexed_days, _USER_DAY_COLUMNS
        )
        user_days, metrics = materialize_with_metrics(
            indexed_days.withColumn("known", F.lit(True)).union(
                unindexed_days.withColumn("known", F.lit(False))
            ),
            days=F.collect_set(F.col("event_date").cast("string")),
        )
        index.append(user_days.filter("NOT known AND event_date IS NOT NULL"))

        candidate_plays = filter_by_days(load.so_far, metrics["days"]).withColumn(
            "event_date", F.to_date("ts")
        )
        self.plays = semi_join(candidate_plays, user_days, _USER_DAY_COLUMNS)
        self._scratch = new_days, user_days

    def __enter__(self) -> _LoadScope:
        return self

    def __exit__(self, *error: object) -> None:
        release_materialized(*self._scratch)

    def rewrite_histories(self) -> None:
        """Rebuild each affected user's history, reusing the stored rows that precede their earliest new play.

        Each stored row represents the first play of a run, and the plays in between don't affect the result.
        """
        table = self._warehouse.table(USERS)
        stored_df = (
            table.read()
            .withColumnRenamed("first_seen", "ts")
            .select(*users.SOURCE_COLUMNS, F.lit(True).alias("stored"))
        )
        combined_df = stored_df.union(
            self.plays.select(*users.SOURCE_COLUMNS, F.lit(False))
        )
        table.upsert(
            users.dim_users(
                self._of_affected(
                    combined_df, F.expr("stored = coalesce(ts < since, true)")
                )
            )
        )

    def _of_affected(self, df: DataFrame, condition: Column) -> DataFrame:
        return df.join(
            self._affected.hint("rebalance"),
            F.expr("user_id <=> affected") & condition,
            "left_semi",
        )
