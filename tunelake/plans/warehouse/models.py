"""The seven warehouse models and the job that builds them in dependency order."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently
from tunelake.operators.combine import union_by_name
from tunelake.plans.warehouse import dimensions, facts, users
from tunelake.schemas import columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_date, by_value

log = logging.getLogger(__name__)

SOURCES = ("listen_events", "songs", "state_codes")


@dataclass(frozen=True)
class Model:
    """A warehouse table, the transformation that computes it from the named ``inputs``, and its main ``key``.

    ``gathered`` indicates that the output is already clustered by the table's partition columns.
    """

    table: TableSpec
    logic: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: str
    gathered: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    def compute(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Compute the model from its input tables, or generate it from the Spark session if it has no inputs."""
        df = (
            self.logic(**{name: tables[name] for name in self.inputs})
            if self.inputs
            else self.logic(spark)
        )
        return df.select(*self.table.columns)


DIM_DATETIME = Model(
    TableSpec(
        "dim",
        "dim_datetime",
        columns(
            """date_key string, date_hour timestamp, hour int, day_of_week int, day_of_month int,
            week_of_year int, month int, year int, weekend_flag boolean"""
        ),
    ),
    dimensions.dim_datetime,
    inputs=(),
    key="date_key",
)
DIM_ARTISTS = Model(
    TableSpec(
        "dim",
        "dim_artists",
        columns(
            "artist_key string, latitude double, longitude double, location string, artist_name string"
        ),
    ),
    dimensions.dim_artists,
    inputs=("songs",),
    key="artist_key",
)
DIM_SONGS = Model(
    TableSpec(
        "dim",
        "dim_songs",
        columns(
            """song_id string, artist_name string, title string, duration double, key int,
            key_confidence double, loudness double, song_hotness double, tempo double, year int"""
        ),
    ),
    dimensions.dim_songs,
    inputs=("songs",),
    key="song_id",
)
DIM_LOCATIONS = Model(
    TableSpec(
        "dim",
        "dim_locations",
        columns(
            """location_key string, city string, state_code string, state_name string, latitude double,
            longitude double, processed_time timestamp"""
        ),
    ),
    dimensions.dim_locations,
    inputs=("listen_events", "state_codes"),
    key="location_key",
)
DIM_USERS = Model(
    TableSpec(
        "dim",
        "dim_users",
        columns(
            """user_key string, user_id bigint, first_name string, last_name string, gender string, level string,
            registration bigint, row_activation_date date, row_expiration_date date, current_row int"""
        ),
    ),
    users.dim_users,
    inputs=("listen_events",),
    key="user_key",
)
DIMENSIONS = (DIM_DATETIME, DIM_ARTISTS, DIM_SONGS, DIM_LOCATIONS, DIM_USERS)

FACT_STREAMS = Model(
    TableSpec(
        "analytics",
        "fact_streams",
        dict.fromkeys(facts.FACT_KEYS, "string") | columns("ts timestamp"),
        by_date("ts"),
    ),
    facts.fact_streams,
    inputs=("listen_events", *(model.name for model in DIMENSIONS)),
    key="user_key",
    gathered=True,
)
WIDE_STREAMS = Model(
    TableSpec(
        "analytics",
        "wide_streams",
        columns(
            """user_key string, artist_key string, song_key string, date_key string, location_key string,
            timestamp timestamp, first_name string, last_name string, gender string, level string, user_id bigint,
            current_user_row int, song_duration double, tempo double, song_name string, city string, state string,
            latitude double, longitude double, hour int, date_hour timestamp, day_of_month int, day_of_week int,
            artist_latitude double, artist_longitude double, artist_name string"""
        ),
        by_date("timestamp"),
    ),
    facts.wide_streams,
    inputs=("fact_streams", *(model.name for model in DIMENSIONS)),
    key="user_key",
    gathered=True,
)

# Each layer depends only on the sources and earlier layers.
LAYERS = (DIMENSIONS, (FACT_STREAMS,), (WIDE_STREAMS,))
MODELS = tuple(model for layer in LAYERS for model in layer)

REFRESH_LOG = TableSpec(
    "control",
    "refreshes",
    columns("run_date date, model string, row_count bigint"),
    by_value(run_date="date"),
)


class BuildError(RuntimeError):
    """Raised when models ``failed`` and any downstream models were ``skipped``. Their tables are left unchanged."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed, self.skipped = failed, skipped


def _resolve_inputs(
    overrides: Mapping[str, DataFrame],
    defaults: Mapping[str, DataFrame],
    names: Sequence[str],
) -> dict[str, DataFrame]:
    return {
        name: overrides[name] if name in overrides else defaults[name] for name in names
    }


def build_models(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    layers: Sequence[Sequence[Model]] = LAYERS,
) -> dict[str, DataFrame]:
    """Overwrite the models' tables, concurrently within each layer, and return them by name.

    Later layers read the tables written by earlier ones; ``sources`` provides all other inputs. A
    failure skips only its downstream models and is raised as :class:`BuildError` at the end.
    """
    built_tables: dict[str, DataFrame] = {}
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def build_model(model: Model) -> None:
        if any(name in failed or name in skipped for name in model.inputs):
            skipped.append(model.name)
            return
        table = warehouse.table(model.table)
        try:
            df = model.compute(
                warehouse.spark, _resolve_inputs(built_tables, sources, model.inputs)
            )
            table.replace(df, gather=not model.gathered)
        except Exception as error:
            log.exception("model %s failed", model.name)
            failed[model.name] = error
        else:
            log.info("model %s built", model.name)
            built_tables[model.name] = table.read()

    for layer in layers:
        map_concurrently(warehouse.spark, build_model, layer)
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return built_tables


def refresh(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], run_date: datetime.date
) -> None:
    """Rebuild all models from the plays staged up to the end of ``run_date``, and log their row counts.

    Each refresh is independent of earlier ones, so missed days need no backfill and an interrupted
    refresh can simply be rerun.
    """
    cutoff = F.lit(run_date + datetime.timedelta(days=1)).cast("timestamp")
    plays = sources["listen_events"].filter(F.col("processed_time") < cutoff)
    tables = build_models(
        warehouse, _resolve_inputs({"listen_events": plays}, sources, SOURCES)
    )
    row_counts = union_by_name(
        df.selectExpr(f"'{name}' AS model", "count(*) AS row_count")
        for name, df in tables.items()
    )
    warehouse.table(REFRESH_LOG).replace(
        row_counts.withColumn("run_date", F.lit(run_date)), partitions=()
    )


def describe_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each model's total rows, rows without nulls and distinct keys."""

    def describe_model(model: Model) -> DataFrame:
        is_complete = " AND ".join(
            f"`{name}` IS NOT NULL" for name in model.table.columns
        )
        return tables[model.name].selectExpr(
            f"'{model.table.schema.upper()}' AS schema_name",
            f"'{model.name}' AS model",
            "count(*) AS row_count",
            f"count_if({is_complete}) AS complete_rows",
            f"count(DISTINCT {model.key}) AS distinct_keys",
        )

    return union_by_name(describe_model(model) for model in MODELS)
