"""End-to-end pipeline from raw messages to dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.plans.dashboard.plays import play_panels
from tunelake.plans.staging.bronze import BROKER_ORDER, bronze_table, build_bronze
from tunelake.plans.staging.tables import ingested_table
from tunelake.plans.warehouse.models import WIDE_STREAMS, build_models
from tunelake.schemas import LISTENS, TOPICS
from tunelake.sinks.tables import Warehouse
from tunelake.sources.messages import MessageSource
from tunelake.streaming.ingest import run_ingest


def messages_to_panels(
    warehouse: Warehouse,
    source: MessageSource,
    songs: DataFrame,
    state_codes: DataFrame,
) -> DataFrame:
    """Ingest available messages, fully rebuild the bronze, star schema and wide tables, and return the play panels.

    Ingestion resumes from its checkpoint and downstream layers are overwritten, so reruns are idempotent.
    """
    run_ingest(warehouse, source, interval=None)
    build_bronze(
        warehouse,
        {topic.name: warehouse.table(ingested_table(topic)).read() for topic in TOPICS},
        BROKER_ORDER,
    )
    plays = warehouse.table(bronze_table(LISTENS)).read()
    models = build_models(
        warehouse, {"listen_events": plays, "songs": songs, "state_codes": state_codes}
    )
    return play_panels(models[WIDE_STREAMS.name])
