"""Tests for ingestion from the broker into tables and a database. Names, addresses and credentials are synthetic."""

from __future__ import annotations

import json

import pytest
from tests.compare import connect
from tests.rows import at, frame, make_message
from tunelake.plans.staging.tables import backfill, read_ingested
from tunelake.plans.warehouse.models import DIMENSIONS
from tunelake.schemas import LISTENS
from tunelake.streaming import drill


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def test_reconcile_detects_duplicate_message(spark, warehouse):
    messages_df = frame(spark, "topic_messages", [make_message(0, {})])
    for backfill_name in ("once", "twice"):
        backfill(warehouse, messages_df, LISTENS, backfill_name)
    with pytest.raises(RuntimeError, match="listen_events"):
        drill.reconcile(warehouse, messages_df)
