"""The fact table of plays and the wide table that joins it with all dimensions.

Both shuffle the plays once, regardless of dimension size, and their output is clustered by day to
match the table partitioning. Only the fixed-size calendar dimension is always broadcast. The other
dimensions should be read from storage so the planner has their size statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import floor_to_hour
from tunelake.functions.text import clean_name
from tunelake.operators.lookups import DayBatches
from tunelake.plans.warehouse.users import drop_zero_length_periods, is_valid_on

FACT_KEYS = ("date_key", "user_key", "location_key", "artist_key", "song_key")

# Listen event columns required to build the fact table.
PLAY_COLUMNS = ("ts", "user_id", "artist", "song", "city", "state", "lat", "lon")

# The key and attributes that the wide table selects from each dimension.
_USER_COLUMNS = (
    "user_key",
    "first_name",
    "last_name",
    "gender",
    "level",
    "user_id",
    "current_row AS current_user_row",
)
_SONG_COLUMNS = (
    "song_id AS song_key",
    "duration AS song_duration",
    "tempo",
    "title AS song_name",
)
_LOCATION_COLUMNS = (
    "location_key",
    "city",
    "state_name AS state",
    "latitude",
    "longitude",
)
_ARTIST_COLUMNS = (
    "artist_key",
    "latitude AS artist_latitude",
    "longitude AS artist_longitude",
    "artist_name",
)
_DATETIME_COLUMNS = ("date_key", "hour", "date_hour", "day_of_month", "day_of_week")


def with_catalogue_names(plays: DataFrame) -> DataFrame:
    """Add the cleaned ``artist_name`` and ``title`` join keys for the artist and song dimensions."""
    return plays.withColumns(
        {"artist_name": clean_name("artist"), "title": clean_name("song")}
    )


def with_user_key(
    plays: DataFrame, users: DataFrame, key: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add ``user_key`` by left-joining every history row that matches on ``key`` and is valid on the play date."""
    aliases = {name: f"period_{name}" for name in key}
    validity_cols = ("row_activation_date", "row_expiration_date")
    periods = (
        drop_zero_length_periods(users)
        .select(*key, *validity_cols, "user_key")
        .withColumnsRenamed(aliases)
    )
    join_conditions = [
        *(F.col(name) == F.col(alias) for name, alias in aliases.items()),
        is_valid_on(F.to_date("ts")),
    ]
    return plays.join(periods, join_conditions, "left").drop(
        *aliases.values(), *validity_cols
    )


def fact_streams(
    listen_events: DataFrame,
    dim_datetime: DataFrame,
    dim_users: DataFrame,
    dim_locations: DataFrame,
    dim_artists: DataFrame,
    dim_songs: DataFrame,
) -> DataFrame:
    """Return every play with its five dimension keys, ``ts`` and ``user_id``. Unmatched lookups yield null keys."""
    locations = dim_locations.selectExpr(
        "city", "state_code state", "latitude lat", "longitude lon", "location_key"
    )
    songs = dim_songs.selectExpr("artist_name", "title", "song_id song_key")
    plays = DayBatches(
        with_catalogue_names(listen_events.select(*PLAY_COLUMNS)).drop(
            "artist", "song"
        ),
        "user_id",
    )
    return (
        plays.rows()
        .transform(
            plays.look_up,
            dim_artists.select("artist_name", "artist_key"),
            ["artist_name"],
            "left",
        )
        .transform(plays.look_up, songs, ["artist_name", "title"], "left")
        .transform(plays.look_up, locations, ["city", "state", "lat", "lon"], "left")
        .transform(with_user_key, *plays.entries(dim_users, ["user_id"]))
        .join(
            F.broadcast(dim_datetime.select("date_hour", "date_key")),
            floor_to_hour("ts") == F.col("date_hour"),
            "left",
        )
        .select(*FACT_KEYS, "ts", "user_id")
    )


def wide_streams(
    fact_streams: DataFrame,
    dim_datetime: DataFrame,
    dim_users: DataFrame,
    dim_locations: DataFrame,
    dim_artists: DataFrame,
    dim_songs: DataFrame,
) -> DataFrame:
    """Denormalize the facts that have all five keys, adding the dimension attributes used by dashboards.

    A user who changes level twice in a day has a duplicate ``user_key``. Zero-length periods are
    dropped before the join so that user's plays aren't duplicated.
    """
    plays = DayBatches(fact_streams.select(*FACT_KEYS, "ts"), "user_key")
    return (
        plays.rows()
        .transform(
            plays.look_up,
            drop_zero_length_periods(dim_users).selectExpr(*_USER_COLUMNS),
            ["user_key"],
        )
        .transform(
            plays.look_up,
            dim_locations.selectExpr(*_LOCATION_COLUMNS),
            ["location_key"],
        )
        .transform(plays.look_up, dim_songs.selectExpr(*_SONG_COLUMNS), ["song_key"])
        .transform(
            plays.look_up, dim_artists.selectExpr(*_ARTIST_COLUMNS), ["artist_key"]
        )
        .join(F.broadcast(dim_datetime.selectExpr(*_DATETIME_COLUMNS)), "date_key")
        .withColumnRenamed("ts", "timestamp")
    )


def wide_from_plays(
    listen_events: DataFrame,
    dim_datetime: DataFrame,
    dim_users: DataFrame,
    dim_locations: DataFrame,
    dim_artists: DataFrame,
    dim_songs: DataFrame,
) -> DataFrame:
    """Build the rows of :func:`wide_streams` directly from the listen events, joining each dimension only once.

    The user, location and song dimensions must first be reshaped with :func:`by_lookup`.
    """
    plays = with_catalogue_names(listen_events).selectExpr(
        "ts AS timestamp",
        "artist_name",
        "title",
        "user_id AS player",
        *(f"{name} AS play_{name}" for name in ("city", "state", "lat", "lon")),
    )
    return (
        plays.join(
            dim_datetime.selectExpr(*_DATETIME_COLUMNS),
            floor_to_hour("timestamp") == F.col("date_hour"),
        )
        .join(dim_locations, ["play_city", "play_state", "play_lat", "play_lon"])
        .join(dim_artists.selectExpr(*_ARTIST_COLUMNS), "artist_name")
        .join(dim_songs, ["artist_name", "title"])
        .join(
            dim_users,
            (F.col("player") == F.col("period_user"))
            & is_valid_on(F.to_date("timestamp")),
        )
    )


def by_lookup(name: str, dimension: DataFrame) -> DataFrame:
    """Reshape a dimension into the columns that plays join on, plus the wide table attributes for the matched key.

    Dimension keys may repeat, e.g. one song ID with two titles. Each row then fans out to all rows with its key.
    """

    def expand_by_key(
        df: DataFrame, key: str, join_cols: Sequence[str], output_cols: Sequence[str]
    ) -> DataFrame:
        same_key_rows = F.collect_list(F.struct(*map(F.expr, output_cols))).over(
            Window.partitionBy(key)
        )
        return df.withColumn("namesakes", same_key_rows).selectExpr(
            *join_cols, "inline(namesakes)"
        )

    if name == "dim_users":
        period_cols = (
            "user_id AS period_user",
            "row_activation_date",
            "row_expiration_date",
        )
        return expand_by_key(
            drop_zero_length_periods(dimension), "user_key", period_cols, _USER_COLUMNS
        )
    if name == "dim_locations":
        geo_cols = (
            "city AS play_city",
            "state_code AS play_state",
            "latitude AS play_lat",
            "longitude AS play_lon",
        )
        return expand_by_key(dimension, "location_key", geo_cols, _LOCATION_COLUMNS)
    return (
        expand_by_key(dimension, "song_id", ("artist_name", "title"), _SONG_COLUMNS)
        if name == "dim_songs"
        else dimension
    )
