"""CLI tests for the corpus jobs. The credential used here is fake."""

from __future__ import annotations

import pytest

from keyloom.cli import build_parser, main
from keyloom.llm import jobs, queries
from keyloom.llm.corpus import BYTE_VOCABULARY, PIECE_VOCABULARY, get_tokenizer_path
from tests.llm.corpora import generate_text, write_corpus


@pytest.mark.parametrize(
    ("commands", "count"),
    [
        (["drop-toxic {docs} {data}/labels.parquet {out} --threshold 0.4"], 4),
        (["drop-near-duplicates {docs} {out} --percent 90"], 3),
        (["remove-repeated-passages {docs} {out}"], 4),
        (["drop-contaminated {docs} {data}/benchmark.parquet {out} --window 3"], 3),
        (["redact-secrets {docs} {out}"], 4),
        (
            [
                "drop-blocked-urls {data}/pages.parquet example.com,example.org org/ads/ {out}"
            ],
            2,
        ),
        (["collapse-periodic-runs {docs} {out} --words 6"], 4),
        (["group-spellings {docs} {out} --min-letters 30"], 0),
        (["fingerprint {docs} {out} --bits 2"], 4),
        (["count-tokens {docs} {pieces} {out}"], 4),
        (["pack-sequences {docs} {bytes} {out} --pieces 2"], 2),
        (
            [
                "write-token-files {docs} {bytes} {out}-ids",
                "read-documents {out}-ids {docs} {out}",
            ],
            4,
        ),
        (["write-shards {docs} n_chars 2 {out}"], 4),
        (["query contamination {data} {out}"], 4),
    ],
    ids=lambda value: value[0].split()[0] if isinstance(value, list) else "",
)
def test_job_writes_expected_row_count(spark, tmp_path, commands, count):
    records = enumerate(
        [
            generate_text(0, 60),
            generate_text(0, 60),
            generate_text(1, 60),
            "token=not-a-real-one",
        ]
    )
    urls = enumerate(
        ["http://example.com", "http://example.org/ads/1", "http://test.org/ads/2"]
    )
    data_dir = write_corpus(
        tmp_path / "data", records, [(0, 0)], [(0, generate_text(1, 5))], urls
    )
    paths = {
        "data": data_dir,
        "docs": f"{data_dir}/documents.parquet",
        "out": tmp_path / "out",
        "bytes": get_tokenizer_path(BYTE_VOCABULARY),
        "pieces": get_tokenizer_path(PIECE_VOCABULARY),
    }
    for command in commands:
        argv = [arg.format(**paths) for arg in command.split()]
        assert main(argv, build_parser(jobs, queries)) == 0
    assert spark.read.parquet(str(paths["out"])).count() == count
