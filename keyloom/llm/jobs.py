"""Corpus jobs with input and output paths. ``docs`` is a Parquet table of ``(doc_id, text)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import (
    decontamination,
    near_duplicates,
    packing,
    passages,
    periodic_runs,
    rule_tables,
    secret_scan,
    sharding,
    spelling,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from keyloom.llm.batches import limit_arrow_batch_size
from keyloom.llm.encoding import encode_documents
from keyloom.llm.fingerprints import Fingerprinter, fingerprint_documents
from keyloom.sources.tables import repartition_small_scan, write_table
from keyloom.sources.text import read_lines


def drop_toxic(
    spark: SparkSession, docs: str, labels: str, output: str, *, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity classifier on (doc_id, toxic) labels and write the non-toxic documents."""
    docs_df = _read_documents(spark, docs)
    model = toxicity.train_toxicity(docs_df, spark.read.parquet(labels))
    return write_table(toxicity.drop_toxic(docs_df, model, threshold), output)


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Deduplicate the corpus, writing one document per near-duplicate group."""
    config = near_duplicates.SimilarityConfig(shingle_words, percent)
    return write_table(
        near_duplicates.drop_near_duplicates(_read_documents(spark, docs), config),
        output,
    )


def remove_repeated_passages(spark: SparkSession, docs: str, output: str) -> DataFrame:
    """Remove passages that appear in an earlier document and write all documents."""
    return write_table(
        passages.remove_repeated_passages(_read_documents(spark, docs)), output
    )


def drop_contaminated(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    output: str,
    *,
    fields: str = "text",
    window: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Write documents that share no word n-gram with a benchmark's comma-separated text fields."""
    benchmark_df = spark.read.parquet(benchmark)
    clean_df = decontamination.drop_contaminated(
        _read_documents(spark, docs), benchmark_df, fields.split(","), window
    )
    return write_table(clean_df, output)


def redact_secrets(
    spark: SparkSession, docs: str, output: str, *, examples: str | None = None
) -> DataFrame:
    """Write documents with secrets redacted, learning extra formats from (kind, value) examples."""
    docs_df = _read_documents(spark, docs)
    labelled_df = secret_scan.extract_labelled_tokens(docs_df)
    if examples:
        labelled_df = labelled_df.union(
            spark.read.parquet(examples).select("kind", "value")
        )
    formats = secret_scan.learn_formats(labelled_df)
    return write_table(secret_scan.redact_secrets(docs_df, formats), output)


def drop_blocked_urls(
    spark: SparkSession,
    pages: str,
    allow: str,
    block: str,
    output: str,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Write pages allowed by comma-separated host/path rules or by a URL model trained on them."""
    rules = [
        url_filter.Rule(host, slash + path, action)
        for action, rule_list in ((url_filter.BLOCK, block), (url_filter.ALLOW, allow))
        for host, slash, path in (
            rule.partition("/") for rule in rule_list.split(",") if rule
        )
    ]
    pages_df = spark.read.parquet(pages)
    model = url_filter.train_url_model(url_filter.label_urls_by_rules(pages_df, rules))
    return write_table(
        url_filter.drop_blocked(pages_df, rules, model, threshold), output
    )


def drop_listed_urls(
    spark: SparkSession,
    pages: str,
    allow: str,
    block: str,
    output: str,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Like drop-blocked-urls, but read text files of any size with one host/path rule per line."""
    allow_rules_df = rule_tables.parse_rules(
        read_lines(spark, allow), rule_tables.ALLOW
    )
    rules_df = allow_rules_df.union(
        rule_tables.parse_rules(read_lines(spark, block), rule_tables.BLOCK)
    )
    pages_df = spark.read.parquet(pages)
    model = url_filter.train_url_model(
        url_filter.label_urls_by_rules(pages_df, rules_df)
    )
    return write_table(
        url_filter.drop_blocked(pages_df, rules_df, model, threshold), output
    )


def collapse_periodic_runs(
    spark: SparkSession, docs: str, output: str, *, words: int = 24, repeats: int = 3
) -> DataFrame:
    """Write documents with each periodic run of words collapsed to its first period."""
    thresholds = periodic_runs.RunThresholds(words, repeats)
    return write_table(
        periodic_runs.collapse_runs(_read_documents(spark, docs), thresholds), output
    )


def group_spellings(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    min_letters: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """Write a mapping from each word in the corpus to its more frequent, canonical spelling."""
    letter_runs_df = spelling.extract_letter_runs(
        _read_documents(spark, docs), min_letters=min_letters
    )
    return write_table(
        spelling.group_spellings(letter_runs_df, min_letters, min_count), output
    )


def fingerprint(
    spark: SparkSession, docs: str, output: str, *, bins: int = 128, bits: int = 8
) -> DataFrame:
    """Write each document's fingerprint."""
    fingerprinter = Fingerprinter(bins=bins, bits=bits)
    return write_table(
        fingerprint_documents(_read_documents(spark, docs), fingerprinter), output
    )


def count_tokens(
    spark: SparkSession, docs: str, vocabulary: str, output: str
) -> DataFrame:
    """Write each document's token count using a SentencePiece vocabulary."""
    model = token_counts.UnigramModel.from_sentencepiece(vocabulary)
    return write_table(
        token_counts.count_tokens(_read_documents(spark, docs), model), output
    )


def pack_sequences(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    *,
    tokens: int = 2048,
    pieces: int = 256,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as packed sequences of token ids."""
    limits = packing.SequenceLimits(tokens, pieces)
    pieces_df = packing.split_into_pieces(
        encode_documents(_read_documents(spark, docs), tokenizer, end_id), limits
    )
    return write_table(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, limits)), output
    )


def write_token_files(
    spark: SparkSession, docs: str, tokenizer: str, output: str, *, end_id: int = 0
) -> None:
    """Write the documents as seekable, compressed token files in a new directory."""
    limit_arrow_batch_size(spark)
    token_files.write_token_files(spark.read.parquet(docs), output, tokenizer, end_id)


def read_documents(
    spark: SparkSession, files: str, wanted: str, output: str
) -> DataFrame:
    """Extract documents from token files for the doc_id values in the ``wanted`` table."""
    return write_table(
        token_files.read_documents(files, spark.read.parquet(wanted)), output
    )


def write_shards(
    spark: SparkSession, docs: str, dimensions: str, shards: int, output: str
) -> None:
    """Write shards of equal text bytes along a space-filling curve over comma-separated columns."""
    docs_df = spark.read.parquet(docs)
    text_bytes = F.octet_length("text")
    sharding.write_shards(
        sharding.assign_shards(docs_df, dimensions.split(","), shards, text_bytes),
        output,
    )


def _read_documents(spark: SparkSession, docs: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return repartition_small_scan(spark.read.parquet(docs))
