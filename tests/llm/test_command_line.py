"""Tests that the CLI passes its options to the operators."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents
from tunelake.llm.__main__ import main


@pytest.mark.parametrize(
    "command, options, texts",
    [
        ("filter", ["--min-words", "3"], ["one two three"]),
        ("strip", ["--length", "4"], ["", " three"]),
    ],
)
def test_cli_runs_operator_and_writes_output(spark, tmp_path, command, options, texts):
    documents(spark, [(1, "one two"), (2, "one two three")]).write.parquet(
        f"{tmp_path}/in"
    )
    main([command, f"{tmp_path}/in", f"{tmp_path}/out", *options])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("text"),
        [(text,) for text in texts],
    )
