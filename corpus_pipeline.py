"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the ``documents`` schema. ``run`` materializes each stage's output as
Parquet in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.
It returns the packing plan; ``write`` saves the cleaned documents and the training sequences:

    python corpus_pipeline.py data/ out/

Documents with null or empty text pass every filter and are packed as a single EOS token. Null ids
get no special handling. Exact duplicate rows are deduplicated in the near-duplicate stage.
Extra columns pass through to the last stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.llm import corpus, recipes
from keyloom.llm.batches import limit_arrow_batch_size
from keyloom.llm.decontamination import drop_contaminated
from keyloom.llm.near_duplicates import drop_near_duplicates
from keyloom.llm.secret_scan import (
    extract_labelled_tokens,
    learn_formats,
    redact_secrets,
)
from keyloom.llm.toxicity import drop_toxic
from keyloom.session import build_session
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import repartition_small_scan


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return drop_toxic(
        repartition_small_scan(docs), recipes.build_toxicity_model(spark, sf_dir)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, corpus.load(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, without dropping any documents."""
    return redact_secrets(docs, learn_formats(extract_labelled_tokens(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting only those that are too long."""
    return recipes.build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan."""
    return _apply_stages(spark, sf_dir, STAGES)


def write(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write the cleaned ``documents`` and their token id ``sequences`` under ``output``."""
    return recipes.write_training_data(
        _apply_stages(spark, sf_dir, STAGES[:-1]), output
    )


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = corpus.load(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write.__doc__)
    parser.add_argument("sf_dir", help="the folder of documents, labels and benchmark")
    parser.add_argument("output")
    write(build_session("corpus pipeline"), **vars(parser.parse_args()))
