"""The calendar, artist, song and location dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.clock import HOUR, add_micros
from tunelake.functions.keys import surrogate_key
from tunelake.functions.numbers import format_decimal
from tunelake.functions.text import clean_name

# Start and length of the calendar dimension. Plays outside this range get a null date key.
CALENDAR_START = "2025-01-01 00:00:00"
CALENDAR_HOURS = 37_514

# Placeholder code and name for states missing from the state lookup table.
UNKNOWN_STATE = "NA"


def dim_datetime(
    spark: SparkSession, start: str = CALENDAR_START, hours: int = CALENDAR_HOURS
) -> DataFrame:
    """Generate one row per hour, with ISO week numbers and weekdays from 1 (Sunday) to 7 (Saturday)."""
    hour = add_micros(F.lit(start).cast("timestamp"), F.col("id") * HOUR)
    return spark.range(hours, numPartitions=1).select(
        F.date_format(hour, "yyyyMMddHH").alias("date_key"),
        hour.alias("date_hour"),
        F.hour(hour).alias("hour"),
        F.dayofweek(hour).alias("day_of_week"),
        F.dayofmonth(hour).alias("day_of_month"),
        F.weekofyear(hour).alias("week_of_year"),
        F.month(hour).alias("month"),
        F.year(hour).alias("year"),
        (F.weekday(hour) >= 5).alias("weekend_flag"),
    )


def _catalogue_name(column: str) -> Column:
    return F.coalesce(clean_name(column), F.lit("")).alias(column)


def dim_artists(songs: DataFrame) -> DataFrame:
    """Return one row per cleaned artist name, resolving conflicts with the maximum of each location column."""
    geo_cols = ["latitude", "longitude", "location"]
    artists = songs.groupBy(_catalogue_name("artist_name")).agg(
        *(F.max(f"artist_{c}").alias(c) for c in geo_cols)
    )
    return artists.select(
        surrogate_key(F.col("artist_name")).alias("artist_key"),
        *geo_cols,
        "artist_name",
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate songs by cleaned artist and title, taking the minimum ID and the maximum of each measure."""
    measures = [
        "duration",
        "key",
        "key_confidence",
        "loudness",
        "song_hotness",
        "tempo",
        "year",
    ]
    return (
        songs.withColumnRenamed("song_hotttnesss", "song_hotness")
        .groupBy(_catalogue_name("artist_name"), _catalogue_name("title"))
        .agg(
            F.min("song_id").alias("song_id"),
            *(F.max(name).alias(name) for name in measures),
        )
        .select("song_id", "artist_name", "title", *measures)
    )


def dim_locations(listen_events: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return one row per location in the listen events, with its latest ``processed_time``.

    Unknown states are grouped together. The surrogate key is computed before their placeholder is filled in.
    """
    max_processed_time = F.max("processed_time").alias("processed_time")
    locations = (
        listen_events.groupBy("city", "state", "lat", "lon")
        .agg(max_processed_time)
        .join(
            state_codes.select("state_code", "state_name"),
            F.col("state") == F.col("state_code"),
            "left",
        )
        .groupBy("city", "state_code", "state_name", "lat", "lon")
        .agg(max_processed_time)
    )
    key = surrogate_key(
        F.col("city"),
        F.col("state_name"),
        format_decimal(F.col("lat")),
        format_decimal(F.col("lon")),
    )
    return locations.select(
        key.alias("location_key"),
        "city",
        *(
            F.coalesce(name, F.lit(UNKNOWN_STATE)).alias(name)
            for name in ("state_code", "state_name")
        ),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "processed_time",
    )
