"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import read_source_rows

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key row count id data set found spans edits term copies weight epoch position block tokens n_tokens "
    "n_words kept ids score fingerprint class_id in_target part start end"
).split()


def generate_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    digit_to_char = str.maketrans("0123456789", "aeioustné月")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_char) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(1, rng.getrandbits(32), 10**12)
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "\x00 \u00a0\u2028\x1c\x85 \ufeff\U0001f3b5\U0001f3b5 é İß"),
    (905, generate_text(120, 905)),
    (905, generate_text(120, 905)),
    (906, generate_text(90, 906)),
    (906, generate_text(95, 907)),
    (None, generate_text(110, 908)),
    (None, None),
    (-(2**63), generate_text(30_000, 909)),
    (2**63 - 1, "a" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a partitioned DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return spark.createDataFrame(table).withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def read_source_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_source_rows(data_dir, "documents")
    ]


def tokenize_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
