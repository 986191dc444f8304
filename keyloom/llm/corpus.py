"""Corpus table schemas and the column helpers shared by all corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.tables import read_table, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables from a data directory."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z in a short text. ``translate`` is slow, so it runs only when needed."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with an operator's own columns."""
    return docs.select(doc_id(), text_or_empty().alias("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column, preserving nulls, and update ``n_chars`` if present."""
    return refresh_n_chars(
        docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    )


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows with non-null text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_columns``, replacing any with the same name."""
    extra_columns = extra_columns or {}
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
