"""Lookup tables for the song catalogue and state codes, loaded from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.execution import cached
from tunelake.plans.staging.us_states import US_STATES
from tunelake.schemas import SONGS, STATE_CODES, columns, to_ddl
from tunelake.sinks.tables import TableSpec, Warehouse

LOOKUPS = {"songs": SONGS, "state_codes": STATE_CODES}


def lookup_table(name: str) -> TableSpec:
    return TableSpec("staging", name, columns("file_name string") | LOOKUPS[name])


def rejects_table(name: str) -> TableSpec:
    return TableSpec(
        "staging", f"{name}_rejects", columns("file_name string, record string")
    )


def load_lookup(warehouse: Warehouse, name: str, records: DataFrame) -> None:
    """Overwrite a lookup table with the valid CSV records, and its rejects table with the malformed ones."""
    with cached(records):
        rejects = records.selectExpr("file_name", "misfit AS record").filter(
            "record IS NOT NULL"
        )
        warehouse.table(rejects_table(name)).replace(rejects)
        warehouse.table(lookup_table(name)).replace(records.filter("misfit IS NULL"))


def seed_state_codes(warehouse: Warehouse) -> None:
    """Create the state codes table with the default values if it doesn't exist."""
    table = warehouse.table(lookup_table("state_codes"))
    if not table.exists():
        states = [(None, code, name) for code, name in US_STATES.items()]
        table.replace(
            warehouse.spark.createDataFrame(states, to_ddl(table.spec.columns))
        )
