"""User base size and retention metrics.

Events are first aggregated to one row per user and day or week, so window sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import DAY, floor_to_hour
from tunelake.functions.nulls import filled
from tunelake.operators.timeline import fill_gaps

ACTIVITY_WINDOWS = (1, 7, 28)


def _running_total(delta_col: str) -> Column:
    return F.sum(delta_col).over(Window.orderBy("event_date"))


def subscribers_daily(listen_events: DataFrame) -> DataFrame:
    """Count free and paid users at the end of each day, along with new users, upgrades and downgrades.

    A user's level is carried forward from their latest play. Timestamp ties resolve to 'paid'.
    """
    user_days = (
        listen_events.filter(filled("user_id", "ts"))
        .filter(F.col("level").isin("free", "paid"))
        .groupBy("user_id", F.to_date("ts").alias("event_date"))
        .agg(F.expr("max(ts) FILTER (WHERE level = 'paid') <=> max(ts) AS paid"))
        .withColumn(
            "was_paid",
            F.lag("paid").over(Window.partitionBy("user_id").orderBy("event_date")),
        )
    )
    daily_deltas = user_days.groupBy("event_date").agg(
        F.expr("count_if(NOT paid) - count_if(NOT was_paid) AS free_users"),
        F.expr("count_if(paid) - count_if(was_paid) AS paid_users"),
        F.expr("count_if(was_paid IS NULL) AS new_users"),
        F.expr("count_if(paid AND NOT was_paid) AS upgrades"),
        F.expr("count_if(was_paid AND NOT paid) AS downgrades"),
    )
    gap_filled = fill_gaps(daily_deltas, [], "event_date", DAY)
    return gap_filled.withColumns(
        {name: _running_total(name) for name in ("free_users", "paid_users")}
    )


def weekly_retention(listen_events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and level of each user's first play."""
    user_weeks = (
        listen_events.filter(filled("user_id", "ts", "level"))
        .groupBy("user_id", F.trunc("ts", "week").alias("week"), "level")
        .agg(F.min("ts").alias("ts"))
    )
    cohort_activity = (
        user_weeks.withColumn(
            "first",
            F.min(F.struct("ts", "level", "week")).over(Window.partitionBy("user_id")),
        )
        .selectExpr(
            "user_id",
            "first.week AS cohort_week",
            "first.level AS first_level",
            "int(datediff(week, first.week) / 7) AS weeks_since",
        )
        .distinct()
    )
    return (
        cohort_activity.groupBy("cohort_week", "first_level", "weeks_since")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(
                Window.partitionBy("cohort_week", "first_level")
            ),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users per day, plus stickiness (1-day / 28-day).

    Each active day adds the user to the count until the window expires or their next active day
    begins. A running sum of these deltas by date avoids a distinct count per window.
    """
    user_days = (
        events.filter(filled("user_id", "ts"))
        .select("user_id", F.to_date("ts").alias("day"))
        .distinct()
    )
    with_next_day = user_days.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    intervals = with_next_day.groupBy("day", "next_day").agg(
        F.count("*").alias("users")
    )
    exits_sql = ", ".join(
        f"{days}, least(next_day, date_add(day, {days}))" for days in ACTIVITY_WINDOWS
    )
    daily_deltas = (
        intervals.selectExpr(
            "users",
            f"stack({len(ACTIVITY_WINDOWS) + 1}, 0, day, {exits_sql}) AS (leaves, event_date)",
        )
        .groupBy("event_date")
        .agg(
            *(
                F.expr(
                    f"sum(CASE leaves WHEN 0 THEN users WHEN {days} THEN -users ELSE 0 END) AS users_{days}d"
                )
                for days in ACTIVITY_WINDOWS
            )
        )
    )
    return (
        fill_gaps(daily_deltas, [], "event_date", DAY)
        .withColumns({name: _running_total(name) for name in daily_deltas.columns[1:]})
        .selectExpr("*", "max(if(users_1d > 0, event_date, NULL)) OVER () AS last_day")
        .filter("event_date <= last_day")
        .select(
            *daily_deltas.columns,
            F.try_divide("users_1d", "users_28d").alias("stickiness"),
        )
    )


def shared_accounts(listen_events: DataFrame) -> DataFrame:
    """Find likely shared accounts: users with plays from multiple sessions and multiple cities in the same hour."""
    plays = listen_events.filter(filled("user_id", "session_id", "ts", "state", "city"))
    visits = plays.select(
        "user_id",
        floor_to_hour("ts").alias("event_hour"),
        "session_id",
        "state",
        "city",
    ).distinct()
    user_hours = visits.groupBy("user_id", "event_hour").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("state", "city").alias("places"),
    )
    is_shared = F.expr("sessions > 1 AND places > 1")
    user_stats = user_hours.groupBy("user_id").agg(
        F.count("*").alias("active_hours"),
        F.count_if(is_shared).alias("shared_hours"),
        F.max("sessions").alias("most_sessions"),
        F.max("places").alias("most_places"),
        F.max(F.when(is_shared, F.col("event_hour"))).alias("last_shared_hour"),
    )
    return user_stats.filter("shared_hours > 0")
