"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nlines\n\n",
    "12 345 !!",
    "no break space \x1c\x85 nul\x00byte",
    "İstanbul ÄÖÜ straße ΣΟΦΟΣ",
    "日本語のテキスト 😀👍🏽 é",
    "it's <|endoftext|> they'll  'VE ",
]

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key word bits doc hash size rank copies kept node version kept_runs draw certain host count c0 _hash"
).split()


def to_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    table = to_table(rows)
    for name in [*CONFLICTING_COLUMNS, "odd.name"]:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ne ra si tu vo"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )
