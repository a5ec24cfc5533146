"""Session summaries, funnels and page navigation analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import materialize
from tunelake.functions.clock import seconds_between
from tunelake.functions.nulls import filled
from tunelake.operators.graph import hitting_probability
from tunelake.operators.ordered import with_next, with_stretch
from tunelake.operators.timeline import funnel_depth
from tunelake.schemas import AUTHS, LISTENS, PAGE_VIEWS, PLAY_PAGE

UPGRADE_PAGE = "Upgrade"
SUBMIT_PAGE = "Submit Upgrade"

# Upgrade funnel steps as (name, page, level). A level of None matches any level.
FUNNEL = (
    ("free_play", PLAY_PAGE, "free"),
    ("upgrade_page", UPGRADE_PAGE, None),
    ("submit", SUBMIT_PAGE, None),
    ("paid_play", PLAY_PAGE, "paid"),
)


def session_summary(events: DataFrame) -> DataFrame:
    """Aggregate all three event types to one row per session, attributed to its earliest non-null user."""
    topic = F.col("topic")
    count_conditions = {
        "plays": topic == LISTENS.name,
        "page_views": topic == PAGE_VIEWS.name,
        "failed_logins": (topic == AUTHS.name) & ~F.col("success"),
    }
    deduplicated = (
        events.filter(filled("session_id", "ts"))
        .groupBy("session_id", "ts", "item_in_session")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            *(
                F.bool_or(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    sort_key = F.struct("ts", F.isnull("item_in_session"), "item_in_session")
    return deduplicated.groupBy("session_id").agg(
        F.min_by(
            "user_id", F.when(F.isnotnull("user_id"), F.struct("ts", "user_id"))
        ).alias("user_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        *(F.count_if(name).alias(name) for name in count_conditions),
        F.min_by("first_page", F.when(F.isnotnull("first_page"), sort_key)).alias(
            "entry_page"
        ),
        F.max_by("last_page", F.when(F.isnotnull("last_page"), sort_key)).alias(
            "exit_page"
        ),
    )


def upgrade_funnel(page_view_events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step in order, with the conversion rate from the previous step."""
    conditions = [
        (F.col("page") == page) & (F.col("level") == level if level else F.lit(True))
        for _, page, level in FUNNEL
    ]
    step = F.coalesce(
        *(
            F.when(condition, step_no)
            for step_no, condition in enumerate(conditions, start=1)
        )
    )
    funnel_views = page_view_events.filter(
        filled("session_id", "ts") & F.col("page").isin([row[1] for row in FUNNEL])
    )
    step_events = funnel_views.select("session_id", "ts", step.alias("step")).dropna()
    totals_sql = ", ".join(
        f"""struct({step_no} AS step_no, '{name}' AS step, count_if(depth >= {step_no}) AS sessions,
        try_divide(count_if(depth >= {step_no}), count_if(depth >= {step_no - 1} AND {step_no} > 1)) AS conversion)"""
        for step_no, (name, _, _) in enumerate(FUNNEL, start=1)
    )
    depths = funnel_depth(step_events, ["session_id"], len(FUNNEL))
    return depths.selectExpr(f"array({totals_sql}) AS steps").select(F.inline("steps"))


def _views_with_next(
    page_view_events: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Drop incomplete and duplicate page views, then add ``ts`` and ``state_cols`` from the session's next view."""
    order_cols = ["ts", "item_in_session", *state_cols]
    views = page_view_events.select("session_id", *order_cols).filter(
        filled("session_id", *order_cols)
    )
    distinct_views = with_stretch(views, ["session_id"]).distinct()
    return with_next(
        distinct_views,
        ["session_id"],
        order_cols,
        F.col("stretch"),
        ["ts", *state_cols],
    )


def page_transitions(page_view_events: DataFrame) -> DataFrame:
    """Compute each page transition's count, probability and mean duration. A null ``to_page`` marks session end."""
    transitions = (
        _views_with_next(page_view_events, ["page"])
        .groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_between("ts", "next.ts")).alias("mean_seconds"),
        )
    )
    probability = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    return transitions.select(
        "from_page",
        "to_page",
        "moves",
        probability.alias("probability"),
        "mean_seconds",
    )


def upgrade_probability(page_view_events: DataFrame) -> DataFrame:
    """Compute the probability of submitting an upgrade before the session ends, per level and page.

    Navigation is modelled as a Markov chain with the observed transition probabilities.
    """
    state_cols = ["level", "page"]
    next_state = F.when(F.isnotnull("next"), F.struct("next.level", "next.page")).alias(
        "onward"
    )
    transitions = materialize(
        _views_with_next(page_view_events, state_cols)
        .groupBy(*state_cols, next_state)
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"source": F.to_json(F.struct(*state_cols)), "target": F.to_json("onward")}
        )
    )
    states = transitions.groupBy(*state_cols, F.col("source").alias("node")).agg(
        F.sum("weight").alias("views")
    )
    goal_nodes = states.filter(F.col("page") == SUBMIT_PAGE).select("node")
    probabilities = hitting_probability(
        transitions.select("source", "target", "weight"), goal_nodes
    )
    scored_states = states.join(probabilities, "node", "left")
    return scored_states.selectExpr(
        *state_cols, "views", "coalesce(probability, 0) AS upgrade_probability"
    )
