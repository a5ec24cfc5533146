"""Forecast one week of hourly plays per state from the preceding weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import cached, materialize_with_metrics
from tunelake.functions.clock import DAY, HOUR, floor_to_hour, instant, micros_between
from tunelake.functions.nulls import filled
from tunelake.plans.learning.scores import report_scores
from tunelake.schemas import EVENT_KEY, columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_date

WEEK_HOURS = 168
HALF_LIFE = 14 * DAY

# Weights are lost to floating-point rounding after this many half-lives, so the calendar can omit older hours.
_MAX_HALF_LIVES = 60

FORECASTS = TableSpec(
    "serving",
    "play_forecasts",
    columns("state_code string, event_hour timestamp, plays bigint, forecast double"),
    by_date("event_hour"),
)


def forecast_last_week(listen_events: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return actual and forecast plays per state for the last 168 hours, trained on all earlier plays.

    The national forecast is the hour-of-day mean multiplied by a day-of-week factor, and is allocated
    to states by their share of plays. Historical weights decay exponentially with a two-week half-life.
    ``flat`` is the baseline: the unweighted mean of all earlier hours.
    """
    plays = (
        listen_events.select(*EVENT_KEY, F.col("state").alias("state_code"))
        .filter(filled("ts"))
        .distinct()
    )
    hourly = plays.groupBy("state_code", floor_to_hour("ts").alias("event_hour")).agg(
        F.count("*").alias("plays")
    )
    counts, metrics = materialize_with_metrics(
        hourly.join(state_codes, "state_code", "left_semi"),
        first=F.unix_micros(F.min("event_hour")),
        last=F.unix_micros(F.max("event_hour")),
    )
    min_ts = metrics["first"] or 0
    max_ts = metrics["last"] or 0
    week_start = max_ts - (WEEK_HOURS - 1) * HOUR
    is_past = F.col("event_hour") < instant(week_start)
    half_lives = micros_between("event_hour", instant(max_ts)) / HALF_LIFE
    weight = F.when(is_past, F.pow(0.5, F.least(half_lives, F.lit(_MAX_HALF_LIVES))))

    def weighted_sum(value: Column, *partition_cols: Column) -> Column:
        return F.sum(value * weight).over(Window.partitionBy(*partition_cols))

    calendar = counts.sparkSession.range(
        max(min_ts, max_ts - _MAX_HALF_LIVES * HALF_LIFE), max_ts + 1, HOUR, 1
    )
    hours = calendar.select(F.timestamp_micros("id").alias("event_hour"))
    baseline = (
        counts.filter(is_past)
        .agg(F.sum("plays") / max((week_start - min_ts) // HOUR, 1))
        .scalar()
    )
    totals = counts.groupBy("event_hour").agg(F.sum("plays").alias("total"))
    hour_of_day = F.hour("event_hour")
    weekday = F.dayofweek("event_hour")
    total = F.col("total")
    hourly_mean = F.try_divide(
        weighted_sum(total, hour_of_day), weighted_sum(F.lit(1), hour_of_day)
    )
    weekday_factor = F.try_divide(
        weighted_sum(total, weekday), weighted_sum(F.col("usual"), weekday)
    )
    national_forecast = (
        hours.join(totals, "event_hour", "left")
        .fillna(0)
        .withColumn("flat", baseline)
        .withColumn("usual", F.coalesce(hourly_mean, "flat"))
        .withColumn("expected", F.col("usual") * F.coalesce(weekday_factor, F.lit(1.0)))
    )
    forecast_hours = F.sequence(
        instant(week_start), instant(max_ts), F.expr("INTERVAL 1 HOUR")
    )
    return (
        counts.filter(is_past)
        .groupBy("state_code")
        .agg(F.sum(F.col("plays") * weight).alias("weighted"))
        .selectExpr("state_code", "weighted / sum(weighted) OVER () AS share")
        .withColumn("event_hour", F.explode(forecast_hours))
        .join(national_forecast, "event_hour")
        .join(counts, ["state_code", "event_hour"], "left")
        .selectExpr(
            "state_code",
            "event_hour",
            "coalesce(plays, 0) AS plays",
            "share * expected AS forecast",
            "flat",
        )
    )


def forecast_and_score(
    warehouse: Warehouse, listen_events: DataFrame, state_codes: DataFrame
) -> dict[str, float | None]:
    """Write the forecast and report the mean absolute error of hourly totals for both the forecast and baseline."""
    with cached(forecast_last_week(listen_events, state_codes)) as forecast:
        warehouse.table(FORECASTS).replace(forecast)
        totals = [F.sum(name).alias(name) for name in ("plays", "forecast")]
        hourly = forecast.groupBy("event_hour", "flat").agg(*totals)
        errors = hourly.selectExpr(
            "avg(abs(plays - forecast)) AS error",
            "avg(abs(plays - flat)) AS baseline_error",
        )
        return report_scores(warehouse, "forecast", errors)
