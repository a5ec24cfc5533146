"""Streaming jobs for play events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelake.execution import cached, map_concurrently, materialize
from tunelake.functions.clock import MINUTE, floor_time, floor_to_hour, add_micros
from tunelake.functions.nulls import filled
from tunelake.functions.text import clean_name
from tunelake.operators.combine import filter_new_rows
from tunelake.operators.ranking import top_n_per_key
from tunelake.plans.staging.bronze import first_arrivals
from tunelake.plans.stored import StoredTables
from tunelake.plans.warehouse.facts import with_catalogue_names, with_user_key
from tunelake.plans.warehouse.users import resolve_overlapping_periods
from tunelake.schemas import EVENT_KEY, LISTENS, columns
from tunelake.sinks.changes import AggregateSpec, KeyedSpec
from tunelake.sinks.tables import TableSpec, Warehouse, by_date, by_hour, by_month
from tunelake.streaming.job import ForeachBatchJob, StreamJob, scan_log_ranges


class DeduplicatedPlays(ForeachBatchJob):
    """Append deduplicated plays to a bronze table, regardless of how late duplicates arrive.

    Each batch is deduplicated against the target table, checking only the keys in its own time ranges.
    Streaming state would have to retain every key indefinitely.
    """

    name = "first_arrivals"
    topics = (LISTENS,)
    PLAYS = TableSpec(
        "bronze", "live_listen_events", LISTENS.staged, by_hour("ts"), delivered=True
    )
    logs = (PLAYS,)

    def transform(self, listen_events: DataFrame) -> DataFrame:
        return listen_events.select(*LISTENS.staged)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bronze_table = self.warehouse.table(self.PLAYS)
        delivery_id = self.delivery(batch_id)
        with cached(first_arrivals(batch_df, LISTENS)) as deduped_plays:
            existing_plays = scan_log_ranges(bronze_table, deduped_plays).filter(
                F.col("delivery") != delivery_id
            )
            bronze_table.deliver(
                filter_new_rows(deduped_plays, existing_plays, EVENT_KEY),
                delivery_id,
                gather=True,
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.PLAYS).read()


def _merge_play_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_hour", "artist_name").agg(
        *(F.sum(name).alias(name) for name in ("plays", "paid_plays")),
        F.max("last_played").alias("last_played"),
    )


class LivePlayCounts(ForeachBatchJob):
    """Count plays per artist and hour. Each batch merges its counts into the table, so the query is stateless."""

    name = "play_counts"
    topics = (LISTENS,)
    COUNTS = AggregateSpec(
        "live",
        "play_counts",
        columns(
            "event_hour timestamp, artist_name string, plays bigint, paid_plays bigint, last_played timestamp"
        ),
        by_date("event_hour"),
        fold=_merge_play_counts,
    )

    def transform(self, listen_events: DataFrame) -> DataFrame:
        return listen_events.filter(filled("ts", "artist")).select(
            floor_to_hour("ts").alias("event_hour"),
            clean_name("artist").alias("artist_name"),
            F.lit(1).alias("plays"),
            F.col("level").eqNullSafe("paid").cast("int").alias("paid_plays"),
            F.col("ts").alias("last_played"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.table(self.COUNTS).merge(
            _merge_play_counts(batch_df), self.delivery(batch_id)
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.COUNTS).read()


class TrendingSongs(ForeachBatchJob):
    """Rank the top songs by hour-over-hour increase in plays, at 15-minute intervals.

    A play affects the eight charts after its event time, however late it arrives. Only those are recomputed.
    """

    name = "trending_songs"
    topics = (LISTENS,)
    chart_length = 5
    PLAYS = TableSpec(
        "live",
        "chart_plays",
        columns("session_id bigint, ts timestamp, artist string, song string"),
        by_hour("ts"),
        delivered=True,
    )
    CHARTS = KeyedSpec(
        "live",
        "trending_songs",
        columns(
            """chart_time timestamp, rank int, artist string, song string, plays bigint, previous_plays bigint,
            gain bigint"""
        ),
        by_month("chart_time"),
        key=("chart_time",),
    )
    logs = (PLAYS,)
    _QUARTER = 15 * MINUTE
    _PER_HOUR = 4

    def _two_hours(self, start_col: str, direction: int) -> Column:
        """Return eight timestamps at 15-minute steps after (``direction=1``) or before (``-1``) ``start_col``."""
        return F.array(
            *(
                add_micros(start_col, direction * step * self._QUARTER)
                for step in range(1, 2 * self._PER_HOUR + 1)
            )
        )

    def transform(self, listen_events: DataFrame) -> DataFrame:
        cleaned_names = [clean_name(name).alias(name) for name in ("artist", "song")]
        return listen_events.select("session_id", "ts", *cleaned_names).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.warehouse.table(self.PLAYS)
        delivery_id = self.delivery(batch_id)
        bucket = floor_time("ts", self._QUARTER).alias("ts")
        affected_times = (
            batch_df.select(bucket)
            .distinct()
            .select(F.explode(self._two_hours("ts", 1)).alias("chart_time"))
        )
        with cached(batch_df), cached(affected_times.distinct()) as chart_times:
            log_table.deliver(batch_df, delivery_id, gather=True)
            required_buckets = chart_times.select(
                F.explode(self._two_hours("chart_time", -1)).alias("ts")
            )
            logged_plays = (
                scan_log_ranges(log_table, required_buckets, self._QUARTER)
                .select(batch_df.columns)
                .distinct()
            )
            bucketed_plays = logged_plays.select(bucket, "artist", "song")
            counts = (
                bucketed_plays.join(required_buckets, "ts", "left_semi")
                .groupBy("ts", "artist", "song")
                .count()
            )
            self.warehouse.table(self.CHARTS).replace_keys(
                chart_times, self._charts(counts, chart_times), delivery_id
            )

    def _charts(self, counts: DataFrame, chart_times: DataFrame) -> DataFrame:
        """Build charts from 15-minute song counts. Repartitioning before the explode avoids an 8x larger shuffle."""
        gains = (
            counts.repartition("artist", "song")
            .select(
                "*", F.posexplode(self._two_hours("ts", 1)).alias("age", "chart_time")
            )
            .groupBy("chart_time", "artist", "song")
            .agg(
                F.expr(f"sum(if(age < {self._PER_HOUR}, count, 0)) AS plays"),
                F.expr(f"sum(if(age < {self._PER_HOUR}, 0, count)) AS previous_plays"),
            )
            .withColumn("gain", F.col("plays") - F.col("previous_plays"))
            .filter("gain > 0")
        )
        charts = top_n_per_key(
            gains, ["chart_time"], [F.desc("gain"), "artist", "song"], self.chart_length
        )
        return charts.join(chart_times, "chart_time", "left_semi")

    def result(self) -> DataFrame:
        return self.warehouse.table(self.CHARTS).read()


class EnrichedPlays(StreamJob):
    """Enrich staged plays from the stored user, artist, song and state dimensions, keeping one row per play.

    The joins are stateless, and Spark's file sink makes the appends exactly-once.
    """

    name = "enriched_plays"
    topics = (LISTENS,)
    PLAYS = TableSpec(
        "live",
        "enriched_plays",
        columns(
            """partition_id bigint, msg_offset bigint, ts timestamp, user_id bigint, user_key string,
            artist_key string, song_id string, tempo double, state_name string"""
        ),
        by_date("ts"),
    )

    def __init__(
        self, warehouse: Warehouse, lookups: Mapping[str, DataFrame] | None = None
    ):
        """``lookups`` provides dim_users, dim_artists, dim_songs and state_codes. Defaults to the warehouse tables."""
        super().__init__(warehouse)
        self._lookups = StoredTables(warehouse) if lookups is None else lookups

    def writer(self, plays: DataFrame) -> DataStreamWriter:
        """Join to dimension snapshots so the tables can be refreshed while the query runs. Restart to pick up changes."""
        dimensions = [
            resolve_overlapping_periods(self._lookups["dim_users"]),
            self._lookups["dim_artists"].select("artist_name", "artist_key"),
            self._lookups["dim_songs"].select(
                "artist_name", "title", "song_id", "tempo"
            ),
            self._lookups["state_codes"].selectExpr(
                "state_code AS state", "state_name"
            ),
        ]
        user_periods, artists, songs, states = map_concurrently(
            self.spark, materialize, dimensions
        )
        enriched = (
            with_catalogue_names(plays)
            .join(artists, "artist_name", "left")
            .join(songs, ["artist_name", "title"], "left")
            .join(states, "state", "left")
            .transform(with_user_key, user_periods)
        )
        return self.warehouse.table(self.PLAYS).stream_writer(enriched)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.PLAYS).read()
