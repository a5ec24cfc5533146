"""Dashboard panels for play metrics. Each takes the wide table, which has one row per play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import HOUR
from tunelake.functions.nulls import filled
from tunelake.operators.combine import join_aggregate
from tunelake.operators.ranking import top_n_per_key
from tunelake.operators.timeline import fill_gaps

EARTH_RADIUS_KM = 6371


def _play_count() -> Column:
    return F.count("*").alias("plays")


def _listener_count() -> Column:
    return F.count_distinct("user_id").alias("listeners")


def _share_of_total(column: str, *partition_cols: str) -> Column:
    """Return each row's share of its window total. Use only on small results, such as one row per state or level."""
    return F.col(column) / F.sum(column).over(Window.partitionBy(*partition_cols))


def top_artists(wide: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most played artists per month and for all time, breaking ties by name."""
    per_user = wide.groupBy(
        F.trunc("timestamp", "month").alias("month"), "artist_name", "user_id"
    ).agg(_play_count())
    per_artist = (
        per_user.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("period", "artist_name")
        .agg(F.sum("plays").alias("plays"), _listener_count())
    )
    ranked = top_n_per_key(
        per_artist, ["period"], [F.desc("plays"), "artist_name"], limit
    )
    return ranked.select("period", "rank", "artist_name", "plays", "listeners")


def plays_per_hour(wide: DataFrame) -> DataFrame:
    """Count plays and listeners per hour from the first play to the last, including hours with no plays."""
    return fill_gaps(
        wide.groupBy("date_hour").agg(_play_count(), _listener_count()),
        [],
        "date_hour",
        HOUR,
    )


def peak_listening_hours(wide: DataFrame) -> DataFrame:
    """Compute each hour's play share and rank within its day of the week. Tied hours share a rank."""
    rank_window = Window.partitionBy("day_of_week").orderBy(F.desc("plays"))
    return (
        wide.groupBy("day_of_week", "hour")
        .agg(_play_count())
        .withColumns(
            {
                "day_share": _share_of_total("plays", "day_of_week"),
                "rank": F.rank().over(rank_window),
            }
        )
    )


def plays_by_state(wide: DataFrame) -> DataFrame:
    """Count plays, listeners and cities per state, with the mean play coordinates for the map."""
    per_user = wide.groupBy("state", "city", "user_id").agg(
        _play_count(),
        F.sum("latitude").alias("latitude"),
        F.sum("longitude").alias("longitude"),
    )
    per_state = per_user.groupBy("state").agg(
        F.sum("plays").alias("plays"),
        _listener_count(),
        F.count_distinct("city").alias("cities"),
        *(
            (F.sum(axis) / F.sum("plays")).alias(axis)
            for axis in ("latitude", "longitude")
        ),
    )
    share = _share_of_total("plays").alias("play_share")
    return per_state.select(
        "state", "plays", "listeners", "cities", share, "latitude", "longitude"
    )


def tier_split(wide: DataFrame) -> DataFrame:
    """Count listeners and plays per subscription level. A user who listened at both levels is counted in both."""
    tiers = wide.groupBy("level").agg(_listener_count(), _play_count())
    return tiers.select(
        "level",
        "listeners",
        _share_of_total("listeners").alias("listener_share"),
        "plays",
        _share_of_total("plays").alias("play_share"),
    )


def plays_time_drilldown(wide: DataFrame) -> DataFrame:
    """Roll up plays, listeners and track duration by year, month, day and hour, including a grand total."""
    date_parts = ["year", "month", "day", "hour"]
    grains = F.lit(["all", *date_parts])
    per_user = wide.groupBy(
        *(F.expr(f"{part}(timestamp)").alias(part) for part in date_parts), "user_id"
    ).agg(_play_count(), F.sum("song_duration").alias("track_seconds"))
    per_period = per_user.rollup(*date_parts).agg(
        F.get(grains, len(date_parts) - F.bit_count(F.grouping_id())).alias("grain"),
        F.sum("plays").alias("plays"),
        _listener_count(),
        F.sum("track_seconds").alias("track_seconds"),
    )
    return per_period.select(
        "grain", *date_parts, "plays", "listeners", "track_seconds"
    )


def top_songs_by_state(wide: DataFrame, limit: int = 5) -> DataFrame:
    """Return each state's most played songs with ``lift``: in-state play share divided by overall play share."""
    counts = (
        wide.filter(filled("state"))
        .groupBy("state", "artist_name", "song_name")
        .agg(_play_count())
    )
    state_totals = counts.groupBy("state").agg(F.sum("plays").alias("state_plays"))
    state_shares = state_totals.select(
        "state", _share_of_total("state_plays").alias("state_share")
    )
    song_shares = counts.withColumn(
        "song_share", _share_of_total("plays", "artist_name", "song_name")
    )
    top_songs = top_n_per_key(
        song_shares, ["state"], [F.desc("plays"), "artist_name", "song_name"], limit
    )
    return join_aggregate(top_songs, state_shares, ["state"]).selectExpr(
        "state",
        "rank",
        "artist_name",
        "song_name",
        "plays",
        "song_share / state_share AS lift",
    )


def audience_by_gender(wide: DataFrame) -> DataFrame:
    """Count plays and listeners by gender, subscription level and weekend versus weekday."""
    return (
        wide.groupBy(
            "gender", "level", F.col("day_of_week").isin(1, 7).alias("weekend")
        )
        .agg(_play_count(), _listener_count())
        .withColumn("plays_per_listener", F.col("plays") / F.col("listeners"))
    )


def artist_reach(wide: DataFrame, home_km: float = 500) -> DataFrame:
    """Aggregate artist-to-listener haversine distances per artist, using plays with valid coordinates for both."""
    geolocated = wide.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180"
    )
    lat_term, lon_term = (
        F.sin(F.radians(F.col(axis) - F.col(f"artist_{axis}")) / 2)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        lat_term**2
        + F.cos(F.radians("latitude"))
        * F.cos(F.radians("artist_latitude"))
        * lon_term**2
    )
    distances = geolocated.withColumn(
        "km", 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    )
    return distances.groupBy("artist_name").agg(
        _play_count(),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("farthest_km"),
        (F.count_if(F.col("km") <= home_km) / F.count("*")).alias("home_share"),
    )


def play_panels(wide: DataFrame, artist_limit: int = 10) -> DataFrame:
    """Compute the hourly, state, tier and top-artist panels in a single scan, with one row per (panel, label)."""
    unpivoted = wide.selectExpr(
        "user_id",
        "date_key AS hourly",
        "state",
        "level AS tier",
        "artist_name AS top_artists",
    ).unpivot("user_id", None, "panel", "label")
    counts = unpivoted.groupBy("panel", "label").agg(_play_count(), _listener_count())
    # The top-N limit applies only to artists, so every other label is ranked in its own group.
    rank_group = F.when(F.col("panel") != "top_artists", F.col("label"))
    grouped = counts.withColumn("own_group", rank_group)
    return top_n_per_key(
        grouped, ["panel", "own_group"], [F.desc("plays"), "label"], artist_limit
    ).select(counts.columns)
