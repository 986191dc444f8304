"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import TABLE_SCHEMAS
from tests.support import frame, write_parquet

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba ke li mo nu ra se ti vo zu ñe ül çi än".split()
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row score spans found hits size digest first vertex id_key text_key place end weight count "
    "outcome shared cell axis0 pool key runs window _slice _salt _key_hash a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", "of", f"edit{seed}"])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "Mixed CASE, ünïcödé 日本語 😀 and odd  spaces \x00 <|endoftext|>.\r\n\n It's"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 50_000),
    (8, "ha " * 3_000),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 80)),
    (None, generate_text(11, 80)),
    (None, None),
    (-(2**63), generate_text(12, 40)),
    (2**63 - 1, generate_text(12, 40)),
]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return frame(spark, records, DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_records(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def write_corpus(
    folder: Path,
    docs: Iterable[tuple] = (),
    toxicity_labels: Iterable[tuple] = (),
    benchmark: Iterable[tuple] = (),
    urls: Iterable[tuple] = (),
) -> str:
    """Write a data directory from (id, value) pairs of texts, labels, benchmark items and URLs."""
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in docs
        ],
        "labels": [(doc_id, None, label) for doc_id, label in toxicity_labels],
        "benchmark": benchmark,
        "pages": [(page_id, url, None) for page_id, url in urls],
    }
    for name, records in tables.items():
        write_parquet(folder / f"{name}.parquet", records, TABLE_SCHEMAS[name])
    return str(folder)


def in_order(records: Iterable[tuple]) -> list[tuple]:
    """Sorted as ``tests.support.rows`` sorts."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
