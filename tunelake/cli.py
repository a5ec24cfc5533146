"""Ingest, warehouse and analytics jobs for the events of a music streaming service."""

from __future__ import annotations

import datetime
import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import catalog
from tunelake.plans.dashboard import estimates
from tunelake.plans.learning import churn, forecast, recommender
from tunelake.plans.monitoring.series import METRIC_HISTORY
from tunelake.plans.reports import REPORTS, run_report
from tunelake.plans.staging import bronze, compaction, landing, lookups, tables
from tunelake.plans.staging.quarantine import quarantine
from tunelake.plans.stored import EVENT_LAYERS, StoredTables
from tunelake.plans.warehouse import incremental, models
from tunelake.schemas import MESSAGES, METRIC_SAMPLES, TOPICS, to_ddl
from tunelake.session import start_session
from tunelake.sinks.tables import MissingTable, Warehouse
from tunelake.sources.csv_files import read_csv_files
from tunelake.sources.messages import MessageSource, message_source
from tunelake.streaming.end_to_end import messages_to_panels
from tunelake.streaming.health import recording_health
from tunelake.streaming.ingest import (
    SINKS,
    IngestAndDiscard,
    IngestToTables,
    compact_every,
    run_ingest,
)
from tunelake.streaming.job import CHECKPOINT_INTERVAL
from tunelake.streaming.live import LIVE_JOBS, start_live_job
from tunelake.streaming.metrics import LatestMetrics
from tunelake.streaming.offsets import COMMITS, DEFAULT_GROUP, ConsumerGroup
from tunelake.streaming.recommendations import prepare_serving

# What can be trained, by which function and from which stored tables.
_TRAINING_JOBS = {
    "recommendations": (recommender.recommend_and_score, "listen_events", "dim_songs"),
    "live_recommendations": (prepare_serving, "listen_events", "dim_songs"),
    "churn": (churn.predict_and_score, "page_view_events"),
    "forecast": (forecast.forecast_and_score, "listen_events", "state_codes"),
}

# The streaming jobs whose result can be shown.
_VIEWABLE_JOBS = LIVE_JOBS | {
    job.name: job for job in (LatestMetrics, IngestAndDiscard)
}


def _create_session(args: Namespace) -> SparkSession:
    return start_session(f"tunelake-{args.command}", settings=dict(args.conf))


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse)


def _source(args: Namespace) -> MessageSource:
    return message_source(args.source, dict(args.option))


def _setup(args: Namespace) -> None:
    """Create the staging tables and the state list where they are missing."""
    warehouse = _warehouse(args)
    tables.set_up_staging(warehouse)
    lookups.seed_state_codes(warehouse)


def _load(args: Namespace) -> None:
    """Replace the song catalogue or the state list with a CSV delivery."""
    warehouse = _warehouse(args)
    records = read_csv_files(warehouse.spark, args.path, lookups.LOOKUPS[args.lookup])
    lookups.load_lookup(warehouse, args.lookup, records)


def _ingest(args: Namespace) -> None:
    """Stream the three event topics into the staging tables, a database or nowhere."""
    warehouse = _warehouse(args)
    source = _source(args)
    after_batch = (
        [ConsumerGroup(warehouse, source, args.group).commit] if args.group else []
    )
    if args.compact_every and issubclass(SINKS[args.sink], IngestToTables):
        after_batch.append(compact_every(warehouse, args.compact_every))
    with (
        recording_health(warehouse, source, args.sink)
        if args.record_health
        else nullcontext()
    ):
        run_ingest(warehouse, source, args.sink, args.interval, after_batch=after_batch)


def _offsets(args: Namespace) -> DataFrame:
    """Show the offsets that ingest has committed, whether or not it is running."""
    return _warehouse(args).table(COMMITS).required().read()


def _compact(args: Namespace) -> None:
    """Merge the small files of the closed days of the staging and landing tables, or of the monitoring samples."""
    warehouse = _warehouse(args)
    target_bytes = args.file_mb * 2**20
    if args.samples:
        compaction.compact_log(
            warehouse.table(METRIC_HISTORY).required(), target_bytes=target_bytes
        )
    else:
        compaction.compact_staging(warehouse, target_bytes)
        compaction.compact_landing(warehouse, target_bytes)


def _restage(args: Namespace) -> None:
    """Parse the landed messages of a range of arrival times anew, and replace their staged rows."""
    warehouse = _warehouse(args)
    warehouse.table(landing.RAW_MESSAGES).required()
    for name, kind in args.add_field:
        tables.add_field(warehouse, name, kind)
    landing.restage(
        warehouse,
        *(F.lit(time.isoformat()).cast("timestamp") for time in (args.start, args.end)),
    )


def _backfill(args: Namespace) -> None:
    """Stage archived messages in one batch, and quarantine those that don't parse."""
    warehouse = _warehouse(args)
    messages = warehouse.spark.read.schema(to_ddl(MESSAGES)).parquet(args.path)
    for topic in tables.get_declared_topics(warehouse):
        tables.backfill(warehouse, messages, topic, args.name)
    quarantine(warehouse, messages)


def _dedup(args: Namespace) -> None:
    """Add the events staged since the last run to the bronze tables, each once."""
    warehouse = _warehouse(args)
    staged = StoredTables(warehouse)
    if args.rebuild:
        bronze.build_bronze(warehouse, staged)
    else:
        for topic in TOPICS:
            bronze.merge_into_bronze(
                warehouse, topic, *staged.for_load(topic.name, args.settle)
            )
            warehouse.table(bronze.bronze_table(topic)).create()


def _build(args: Namespace) -> None:
    """Rebuild the dimensions, the fact table and the wide table."""
    warehouse = _warehouse(args)
    layers = [
        [model for model in layer if not args.only or model.name in args.only]
        for layer in models.LAYERS
    ]
    models.build_models(warehouse, StoredTables(warehouse, args.layer), layers)


def _refresh(args: Namespace) -> None:
    """The daily job: rebuild all models from the plays staged up to a date, and log their sizes."""
    warehouse = _warehouse(args)
    models.refresh(warehouse, StoredTables(warehouse, args.layer), args.run_date)


def _update(args: Namespace) -> None:
    """Bring the intraday user, location and fact tables up to the newest staged play."""
    warehouse = _warehouse(args)
    stored = StoredTables(warehouse, args.layer)
    plays, receipts = stored.for_load("listen_events", args.settle)
    incremental.update_facts(warehouse, plays, stored, receipts)


def _run(args: Namespace) -> DataFrame:
    """Carry the waiting messages through all layers and show the play panels."""
    warehouse = _warehouse(args)
    stored = StoredTables(warehouse)
    return messages_to_panels(
        warehouse, _source(args), stored["songs"], stored["state_codes"]
    )


def _live(args: Namespace) -> None:
    """Keep one of the live tables current from the broker."""
    start_live_job(
        args.job, _warehouse(args), _source(args), args.interval
    ).awaitTermination()


def _metrics(args: Namespace) -> None:
    """Take in the monitoring samples that are dropped into a folder as Parquet files."""
    warehouse = _warehouse(args)
    samples = warehouse.spark.readStream.schema(to_ddl(METRIC_SAMPLES)).parquet(
        args.path
    )
    LatestMetrics(warehouse).start(samples, interval=args.interval).awaitTermination()


def _show(args: Namespace) -> DataFrame:
    """Read what a streaming job has stored so far."""
    return _VIEWABLE_JOBS[args.job](_warehouse(args)).result()


def _train(args: Namespace) -> None:
    """Learn a model and fill its serving table. Held-out scores are logged and stored."""
    warehouse = _warehouse(args)
    stored = StoredTables(warehouse, args.layer)
    training, *inputs = _TRAINING_JOBS[args.model]
    training(warehouse, *(stored[name] for name in inputs))


def _sketch(args: Namespace) -> DataFrame:
    """Store the active-user sketches of some days, and roll up all that are stored."""
    warehouse = _warehouse(args)
    views = StoredTables(warehouse, args.layer, args.since, args.until)[
        "page_view_events"
    ]
    estimates.store_user_sketches(warehouse, views)
    return estimates.roll_up_users(warehouse.table(estimates.USER_SKETCHES).read())


def _report(args: Namespace) -> DataFrame:
    """Draw a report from the stored tables."""
    return run_report(
        args.name, StoredTables(_warehouse(args), args.layer, args.since, args.until)
    )


def _sql(args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, named like dim.dim_users or analytics.wide_streams."""
    warehouse = _warehouse(args)
    StoredTables(warehouse, args.layer).publish()
    return warehouse.spark.sql(args.statement)


def _query(args: Namespace) -> DataFrame:
    """Run any job or report over a folder of source tables, without a warehouse."""
    return catalog.get_all_queries()[args.name](_create_session(args), args.data)


def _list(args: Namespace) -> None:
    """List the queries. Those marked with * can also be drawn from a warehouse as reports."""
    for subject in catalog.QUERY_PACKAGES:
        print(subject.rpartition(".")[2])
        for name, query in catalog.discover_queries(subject).items():
            print(
                f"  {'*' if name in REPORTS else ' '} {name:32} {inspect.getdoc(query).splitlines()[0]}"
            )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = defaultdict(lambda: ArgumentParser(add_help=False))
    groups["warehouse"].add_argument(
        "--warehouse", "-w", required=True, help="folder of the tables and checkpoints"
    )
    groups["layer"].add_argument(
        "--layer", choices=EVENT_LAYERS, default="staging", help="where to read events"
    )
    groups["settle"].add_argument(
        "--settle",
        type=float,
        default=300,
        metavar="SECONDS",
        help="leave newer rows to the next run (%(default)s)",
    )
    groups["days"].add_argument(
        "--since", type=datetime.date.fromisoformat, help="first UTC date to read"
    )
    groups["days"].add_argument(
        "--until", type=datetime.date.fromisoformat, help="last UTC date to read"
    )
    groups["source"].add_argument(
        "--source",
        required=True,
        help="kafka://HOST:PORT, or a folder of broker records",
    )
    groups["source"].add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option of Spark's reader",
    )
    groups["pace"].add_argument(
        "--interval",
        default=CHECKPOINT_INTERVAL,
        help="time between batches (%(default)s)",
    )
    groups["pace"].add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="process what has arrived, then stop",
    )
    groups["rows"].add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    groups["rows"].add_argument(
        "--rows",
        type=int,
        default=50,
        help="otherwise print so many rows (%(default)s)",
    )
    return dict(groups)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tunelake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    shared = _build_parent_parsers()

    def add(
        action: Callable[[Namespace], DataFrame | None], *groups: str
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        about = action.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=[shared[key] for key in groups]
        )
        command.set_defaults(action=action)
        return command

    add(_setup, "warehouse")
    load = add(_load, "warehouse")
    load.add_argument("lookup", choices=lookups.LOOKUPS)
    load.add_argument("path", help="a CSV file, a folder of them or a pattern")
    ingest = add(_ingest, "warehouse", "source", "pace")
    ingest.add_argument(
        "--sink",
        choices=SINKS,
        default="landing",
        help="landing is tables plus the raw messages",
    )
    ingest.add_argument(
        "--group",
        nargs="?",
        const=DEFAULT_GROUP,
        help="commit offsets under a group (%(const)s)",
    )
    ingest.add_argument(
        "--compact-every", type=int, metavar="BATCHES", help="not while a backfill runs"
    )
    ingest.add_argument(
        "--record-health",
        action="store_true",
        help="store the job's rates and lag as samples",
    )
    add(_offsets, "warehouse", "rows")
    compact = add(_compact, "warehouse")
    compact.add_argument(
        "--file-mb", type=int, default=128, help="target file size (%(default)s)"
    )
    compact.add_argument(
        "--samples",
        action="store_true",
        help="merge the samples, while no job records any",
    )
    restage = add(_restage, "warehouse")
    restage.add_argument(
        "start",
        type=datetime.datetime.fromisoformat,
        help="first arrival time, by default in UTC",
    )
    restage.add_argument(
        "end",
        type=datetime.datetime.fromisoformat,
        help="first arrival time that is left out",
    )
    restage.add_argument(
        "--add-field",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="declare a column first",
    )
    backfill = add(_backfill, "warehouse")
    backfill.add_argument("path", help="Parquet files of broker records")
    backfill.add_argument(
        "--name", required=True, help="running the same name again adds nothing twice"
    )
    add(_dedup, "warehouse", "settle").add_argument(
        "--rebuild", action="store_true", help="start from all staged rows"
    )
    build = add(_build, "warehouse", "layer")
    build.add_argument(
        "--only",
        nargs="+",
        choices=[model.name for model in models.MODELS],
        metavar="MODEL",
    )
    add(_refresh, "warehouse", "layer").add_argument(
        "run_date", type=datetime.date.fromisoformat
    )
    add(_update, "warehouse", "layer", "settle")
    add(_run, "warehouse", "source", "rows")
    add(_live, "warehouse", "source", "pace").add_argument("job", choices=LIVE_JOBS)
    add(_metrics, "warehouse", "pace").add_argument("path")
    add(_show, "warehouse", "rows").add_argument("job", choices=_VIEWABLE_JOBS)
    add(_train, "warehouse", "layer").add_argument("model", choices=_TRAINING_JOBS)
    add(_sketch, "warehouse", "layer", "days", "rows")
    add(_report, "warehouse", "layer", "days", "rows").add_argument(
        "name", choices=REPORTS, metavar="NAME"
    )
    add(_sql, "warehouse", "layer", "rows").add_argument("statement")
    query = add(_query, "rows")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per source table"
    )
    add(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which a scheduler can act on."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    try:
        rows = args.action(args)
    except (MissingTable, models.BuildError) as error:
        print(f"tunelake {args.command}: {error}", file=sys.stderr)
        return 1
    if rows is not None and args.output:
        rows.write.parquet(args.output)
    elif rows is not None:
        rows.show(args.rows, truncate=False)
    return 0
