"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a ``documents`` table.

Token ids and long lists are reported as digests so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.integers import truncating_div
from keyloom.llm import corpus
from keyloom.llm.batches import limit_arrow_batch_size
from keyloom.llm.decontamination import benchmark_overlap
from keyloom.llm.fingerprints import Fingerprinter
from keyloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from keyloom.llm.passages import find_repeated_passages
from keyloom.llm.periodic_runs import find_runs
from keyloom.llm.recipes import (
    documents,
    is_held_out,
    build_packing_plan,
    build_toxicity_model,
    with_checksum,
)
from keyloom.llm.secret_scan import (
    LEARNED,
    RULES,
    find_secrets,
    extract_labelled_tokens,
    learn_formats,
)
from keyloom.llm.sharding import assign_shards
from keyloom.llm.token_counts import UnigramModel, count_tokens
from keyloom.llm.token_files import read_token_files, write_token_files
from keyloom.llm.toxicity import score_toxicity
from keyloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_urls_by_rules,
    train_url_model,
)
from keyloom.sources.scratch import ScratchDirectory, materialize

NUM_SHARDS = 24
_ROW_OVERHEAD_BYTES = 8
URL_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return build_packing_plan(documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read them back and checksum each one."""
    limit_arrow_batch_size(spark)
    path = ScratchDirectory(spark, "tokens").path("files")
    docs = corpus.load(spark, data_dir, "documents")
    write_token_files(docs, path, corpus.get_tokenizer_path(corpus.BYTE_VOCABULARY))
    return with_checksum(read_token_files(spark, path))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, detected by rules or by formats learned from rule matches."""
    docs = documents(spark, data_dir)
    secrets = find_secrets(
        docs, learn_formats(extract_labelled_tokens(docs)), with_names=True
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    rule_spans = F.filter("spans", lambda span: span.kind != LEARNED)
    return secrets.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(LEARNED).alias("n_learned"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles at 85% similarity."""
    return find_near_duplicate_groups(
        documents(spark, data_dir), SimilarityConfig(3, 85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a fifth of the labels held out."""
    return score_toxicity(
        documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = corpus.load(spark, data_dir, "benchmark")
    return benchmark_overlap(documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word and token counts and log-probability under a 32,000-piece model."""
    model = UnigramModel.from_sentencepiece(
        corpus.get_tokenizer_path(corpus.PIECE_VOCABULARY)
    )
    return count_tokens(documents(spark, data_dir), model)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and count repeated and removed characters."""

    def count_chars(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        )

    return find_repeated_passages(documents(spark, data_dir)).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        count_chars("repeated").alias("repeated_chars"),
        count_chars("removed").alias("removed_chars"),
        "text",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size."""
    text = corpus.text_or_empty().cast("binary")
    metadata = corpus.load(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(metadata, "metadata"), ["lang", "source", "size"], NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to models trained on rule-labelled URLs."""
    pages = corpus.load(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_urls_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def build_edit_report(
    neighbours: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compare each ``fingerprint_neighbours`` row with its ``edited`` text and with the next row."""
    original = F.col("fingerprint")
    edited = F.col("edited_fingerprint")
    return neighbours.withColumn(
        "edited_fingerprint", fingerprinter.fingerprint(F.col("edited"))
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.hex(original).alias("fingerprint"),
        F.hex(edited).alias("edited_fingerprint"),
        fingerprinter.likeness(original, edited).alias("near_edited"),
        "near_next",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic runs, most repeated run (first on ties) and collapsed text."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(run.words * best.period > best.words * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.first_word, run.words, run.period), F.lit("\n")
        )

    doc_runs = find_runs(docs).withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), pick_more_repeated)
    )
    top_run = F.col("top")
    collapsed = F.array_join(corpus.split_words(F.col("collapsed")), " ")
    return doc_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        top_run.first_word.alias("start"),
        top_run.words.alias("length"),
        top_run.period.alias("period"),
        truncating_div(1000 * top_run.words, top_run.period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(collapsed, 256).alias("collapsed_sha256"),
    )
