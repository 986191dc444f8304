"""Processing steps over a directory of corpus tables, shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import corpus
from keyloom.llm.batches import limit_arrow_batch_size
from keyloom.llm.encoding import encode_documents
from keyloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from keyloom.llm.toxicity import ToxicityModel, train_toxicity
from keyloom.sources.tables import repartition_small_scan, write_table

_NUM_FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the Arrow batch size and load the corpus, repartitioned to use all cores if small."""
    limit_arrow_batch_size(spark)
    return repartition_small_scan(corpus.load(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return true for the fifth of document ids whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    labels = corpus.load(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(corpus.load(spark, data_dir, "documents"), labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, shuffling each piece's checksum instead of its token ids."""
    encoded = encode_documents(docs, corpus.get_tokenizer_path(corpus.BYTE_VOCABULARY))
    return pack_pieces(with_checksum(split_into_pieces(encoded)))


def write_training_data(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write ``documents`` and packed ``sequences`` under ``output_dir``; return the sequences."""
    stored = write_table(docs, f"{output_dir}/documents")
    encoded = encode_documents(
        stored, corpus.get_tokenizer_path(corpus.BYTE_VOCABULARY)
    )
    return write_table(
        assemble_sequences(pack_pieces(split_into_pieces(encoded))),
        f"{output_dir}/sequences",
    )


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace the ``token_ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
