"""Throughput, load and outages of the processes that run ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    HOUR,
    floor_time,
    floor_to_hour,
    micros_between,
    seconds_between,
    add_micros,
)
from tunelake.operators.combine import repeat_rows, union_by_name
from tunelake.operators.ordered import collapse_runs, with_next
from tunelake.plans.monitoring.series import (
    CPU_LOAD,
    DIRECT_USED,
    HEAP_USED,
    IN_POOL_USAGE,
    MANAGED_USED,
    MANAGER,
    OUT_POOL_USAGE,
    RECORDS_PER_SECOND,
    RECORDS_TOTAL,
    RUNNING_JOBS,
    SCRAPE_INTERVAL,
    SCRAPE_UP,
    WORKER,
    label,
    deduplicate_samples,
    latest_per_scrape_interval,
    filter_valid_samples,
    metric_value,
)

# A task is under back-pressure when its input or output buffer pool usage reaches this fraction.
BACKPRESSURE_THRESHOLD = 0.9


def source_throughput(samples: DataFrame) -> DataFrame:
    """Sum the source operators' record rate and cumulative count per scrape interval: in total, by operator and by worker."""
    source_samples = (
        latest_per_scrape_interval(samples, RECORDS_PER_SECOND, RECORDS_TOTAL)
        .select("slot", "metric", "value", label("operator_name"), label("instance"))
        .filter(F.col("operator_name").startswith("Source"))
    )
    breakdowns = F.expr(
        "stack(3, 'total', NULL, 'operator', operator_name, 'instance', instance) AS (breakdown, member)"
    )
    return (
        source_samples.select("*", breakdowns)
        .groupBy("slot", "breakdown", "member")
        .agg(
            F.sum(metric_value(RECORDS_PER_SECOND)).alias("records_per_second"),
            F.sum(metric_value(RECORDS_TOTAL)).alias("records_total"),
        )
    )


def process_cpu_memory(samples: DataFrame) -> DataFrame:
    """Return CPU load, heap and managed memory of every manager and worker process per scrape interval."""
    gauges = {
        "cpu_load": CPU_LOAD,
        "heap_bytes": HEAP_USED,
        "managed_bytes": MANAGED_USED,
    }
    manager_metrics = {
        column: metric.format(role=MANAGER) for column, metric in gauges.items()
    }
    worker_metrics = {
        column: metric.format(role=WORKER) for column, metric in gauges.items()
    }
    role = F.when(F.col("metric").isin(*manager_metrics.values()), MANAGER).otherwise(
        WORKER
    )
    return (
        latest_per_scrape_interval(
            samples, *manager_metrics.values(), *worker_metrics.values()
        )
        .groupBy("slot", role.alias("role"), label("instance"), label("tm_id"))
        .agg(
            *(
                F.max(
                    metric_value(manager_metrics[column], worker_metrics[column])
                ).alias(column)
                for column in gauges
            )
        )
    )


def cluster_jobs_and_memory(samples: DataFrame) -> DataFrame:
    """Return the running job count and total worker memory per scrape interval."""
    gauges = {
        "running_jobs": RUNNING_JOBS,
        "heap_bytes": HEAP_USED.format(role=WORKER),
        "managed_bytes": MANAGED_USED.format(role=WORKER),
    }
    return (
        latest_per_scrape_interval(samples, *gauges.values())
        .groupBy("slot")
        .agg(
            *(
                F.sum(metric_value(metric)).alias(column)
                for column, metric in gauges.items()
            )
        )
        .withColumn(
            "total_bytes",
            F.expr("coalesce(heap_bytes + managed_bytes, heap_bytes, managed_bytes)"),
        )
    )


def back_pressure(samples: DataFrame) -> DataFrame:
    """Return direct memory, peak buffer pool usage and the back-pressured task count per worker and scrape interval."""
    usage = metric_value(IN_POOL_USAGE, OUT_POOL_USAGE)
    gauges = {
        "direct_bytes": DIRECT_USED,
        "in_pool_usage": IN_POOL_USAGE,
        "out_pool_usage": OUT_POOL_USAGE,
    }
    usage_sort_key = F.when(
        usage.isNotNull(), F.struct(-usage, F.isnull("task_name"), "task_name")
    )
    back_pressured_task = F.when(
        usage >= BACKPRESSURE_THRESHOLD, F.struct("task_name", "subtask_index")
    )
    return (
        latest_per_scrape_interval(samples, *gauges.values())
        .select(
            "slot",
            "metric",
            "value",
            *map(label, ["instance", "tm_id", "task_name", "subtask_index"]),
        )
        .groupBy("slot", "instance", "tm_id")
        .agg(
            *(
                F.max(metric_value(metric)).alias(column)
                for column, metric in gauges.items()
            ),
            F.min(usage_sort_key)["task_name"].alias("fullest_task"),
            F.size(F.collect_set(back_pressured_task))
            .cast("bigint")
            .alias("pressured_tasks"),
        )
    )


def job_outages(samples: DataFrame) -> DataFrame:
    """Find periods in which a manager reported no running jobs, with the time to recovery."""
    job_counts = deduplicate_samples(
        filter_valid_samples(samples, RUNNING_JOBS), label("instance")
    )
    status_runs = collapse_runs(
        job_counts.withColumn("down", F.col("value") == 0),
        ["instance"],
        ["ts", "down"],
        floor_to_hour("ts"),
        lambda previous, current: current["down"] == previous["down"],
    ).select("instance", "first.*", "length")
    outages = with_next(
        status_runs, ["instance"], ["ts"], floor_to_hour("ts"), ["ts"]
    ).filter("down")
    return outages.select(
        "instance",
        F.col("ts").alias("started_at"),
        F.col("next.ts").alias("recovered_at"),
        seconds_between("ts", "next.ts").alias("recovery_seconds"),
        F.col("length").alias("samples"),
    )


def scrape_availability(samples: DataFrame) -> DataFrame:
    """Compute the scrape success rate per target and hour, to distinguish monitoring gaps from real inactivity.

    A scrape is ``expected`` in every interval from the target's first sample to the latest sample of any
    target. Expected scrapes with no sample are ``missed`` and reduce availability, as do recorded ``failures``.
    """
    scrapes = deduplicate_samples(
        filter_valid_samples(samples, SCRAPE_UP), label("job"), label("instance")
    )
    is_failure = F.col("value") != 1
    recorded_scrapes = scrapes.groupBy(
        "job", "instance", floor_to_hour("ts").alias("scrape_hour")
    ).agg(
        F.count("*").alias("scrapes"),
        F.count_if(is_failure).alias("failures"),
        F.max(F.when(is_failure, F.col("ts"))).alias("last_failure"),
        floor_time(F.min("ts"), SCRAPE_INTERVAL).alias("first_due"),
        F.max("ts").alias("last_due"),
    )
    targets = recorded_scrapes.groupBy("job", "instance").agg(
        F.min("first_due").alias("first_due")
    )
    time_ranges = targets.withColumn(
        "last_due", recorded_scrapes.agg(F.max("last_due")).scalar()
    )
    target_hours = repeat_rows(
        time_ranges,
        F.floor(micros_between(floor_to_hour("first_due"), "last_due") / HOUR) + 1,
        "step",
    )
    hour_start = add_micros(floor_to_hour("first_due"), F.col("step") * HOUR)
    overlap_micros = micros_between(
        F.greatest(hour_start, "first_due"),
        F.least(add_micros(hour_start, HOUR - 1), "last_due"),
    )
    expected_scrapes = target_hours.withColumns(
        {
            "scrape_hour": hour_start,
            "expected": F.floor(overlap_micros / SCRAPE_INTERVAL) + 1,
        }
    )
    counts = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("expected", "scrapes", "failures")
    )
    return (
        union_by_name([expected_scrapes, recorded_scrapes])
        .groupBy("job", "instance", "scrape_hour")
        .agg(*counts, F.max("last_failure").alias("last_failure"))
        .selectExpr(
            "job",
            "instance",
            "scrape_hour",
            "expected",
            "scrapes",
            "greatest(expected - scrapes, 0) AS missed",
            "failures",
            "(scrapes - failures) / greatest(expected, scrapes) AS availability",
            "last_failure",
        )
    )
