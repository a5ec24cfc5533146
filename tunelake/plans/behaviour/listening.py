"""Playback metrics: peak concurrency and skip rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import DAY, SECOND, seconds_between, add_micros
from tunelake.functions.nulls import filled
from tunelake.functions.numbers import is_finite
from tunelake.functions.text import clean_name
from tunelake.operators.ordered import with_next, with_stretch
from tunelake.operators.timeline import hourly_peak_overlap
from tunelake.schemas import EVENT_KEY


def concurrent_plays_peak(listen_events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays in each hour and when it occurred.

    Each play is assumed to run for its full duration. Plays longer than a day are excluded.
    """
    plays = (
        listen_events.filter(
            F.isnotnull("ts")
            & (F.col("duration") > 0)
            & (F.col("duration") <= DAY // SECOND)
        )
        .select(*EVENT_KEY, "duration")
        .distinct()
    )
    intervals = plays.select(
        F.col("ts").alias("starts"),
        add_micros("ts", F.ceil("duration") * SECOND).alias("ends"),
    )
    return hourly_peak_overlap(intervals).toDF("event_hour", "peak_plays", "peak_at")


def song_skip_rates(listen_events: DataFrame) -> DataFrame:
    """Compute each song's skip rate: the share of plays where the session's next play starts before the midpoint.

    A session's last play is excluded because its outcome is unknown. Any later row can be the
    next play, even one without a valid name or duration.
    """
    session_events = listen_events.filter(filled("session_id", "ts"))
    play_times = with_stretch(
        session_events.select("session_id", "ts"), ["session_id"]
    ).distinct()
    next_play_times = with_next(
        play_times, ["session_id"], ["ts"], F.col("stretch"), ["ts"]
    )
    plays = (
        session_events.filter(is_finite("duration") & (F.col("duration") > 0))
        .select(
            "session_id",
            "ts",
            "duration",
            clean_name("artist").alias("artist"),
            clean_name("song").alias("song"),
        )
        .dropna()
        .distinct()
    )
    is_skipped = seconds_between("ts", "next.ts") < F.col("duration") / 2
    return (
        plays.join(next_play_times.filter("next IS NOT NULL"), ["session_id", "ts"])
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays"), F.count_if(is_skipped).alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("plays"))
    )
