"""Token counts over lines of text. Nothing is trimmed, case-folded or normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.parsing import tokens


def split_lines(documents: DataFrame) -> DataFrame:
    """Split ``text`` on line feeds into one row per ``line``. Null text produces no rows."""
    return documents.select(F.explode(F.split("text", "\n", -1)).alias("line"))


def explode_tokens(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Explode ``line`` into one ``token`` per field, dropping only trailing empty fields."""
    return lines.select(F.explode(tokens(F.col("line"), sep)).alias("token"))


def token_counts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Return ``(token, occurrences)``, with counts partially aggregated before the shuffle."""
    return (
        explode_tokens(lines, sep)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
