from __future__ import annotations

import io
import itertools
import zlib

import numpy as np
import pytest
import zstandard

from keyloom.errors import UnsafeOutputError
from keyloom.llm import queries
from keyloom.llm.corpus import BYTE_VOCABULARY, get_tokenizer_path
from keyloom.llm.token_files import read_documents, read_token_files, write_token_files
from tests.llm.brute_force import token_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import frame, rows


def write(spark, records, folder, **options):
    docs_df = with_conflicting_columns(documents(spark, records))
    write_token_files(
        docs_df, str(folder), get_tokenizer_path(BYTE_VOCABULARY), **options
    )


def read_documents_by_id(spark, folder, *doc_ids):
    return read_documents(
        str(folder), frame(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")
    )


def test_stored_tokens_match_tokenizer_output(spark, small_dir):
    records = sorted(read_records(small_dir, "documents", "doc_id", "text"))
    encoded = [token_bytes(text) for _, text in records]
    offsets = itertools.accumulate(
        (len(token_ids) // 4 for token_ids in encoded), initial=0
    )
    assert rows(queries.stored_tokens(spark, small_dir)) == [
        (doc_id, offset, len(token_ids) // 4, zlib.crc32(token_ids))
        for (doc_id, _), offset, token_ids in zip(records, offsets, encoded)
    ]


def test_edge_case_rows_round_trip_and_support_lookup_by_id(
    spark, tmp_path, split_everything
):
    records = (
        EDGE_CASE_ROWS
        + [(n, generate_text(n, 9)) for n in range(20, 80, 2)]
        + [(50, "again")] * 7
    )
    folder = tmp_path / "tokens with spaces é"
    write(spark, records, folder, documents_per_file=3)
    (folder / "tokens-left-by-a-lost-task.zst").write_bytes(b"half a file")
    stored = sorted(rows(read_token_files(spark, str(folder))), key=lambda row: row[1])
    assert [row[0] for row in stored] == [doc_id for doc_id, _ in in_order(records)]
    assert [row[1] for row in stored] == [
        0,
        *itertools.accumulate(row[2] for row in stored[:-1]),
    ]
    expected = in_order((doc_id, token_bytes(text)) for doc_id, text in records)
    assert in_order((row[0], row[3]) for row in stored) == expected

    lookup_ids = [-(2**63), 0, 9, 9, 50, 2**63 - 1, *range(21, 40)]
    assert rows(read_documents_by_id(spark, folder, None, *lookup_ids)) == sorted(
        r for r in stored if r[0] in lookup_ids
    )
    with pytest.raises(UnsafeOutputError):
        write(spark, records, folder)


def test_corruption_is_isolated_to_one_zstd_frame(spark, tmp_path):
    records = [(n, generate_text(n, 3)) for n in range(40)]
    write(spark, records, tmp_path)
    (first_file,) = tmp_path.glob("tokens-0-*.zst")
    content = bytearray(first_file.read_bytes())
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    token_ids = np.frombuffer(reader.read(), "<u2").astype("<u4").tobytes()
    assert token_ids.startswith(token_bytes(records[0][1]) + token_bytes(records[1][1]))

    # Simulate corruption by flipping one bit in the first document's token IDs.
    content[12] ^= 1
    first_file.write_bytes(content)
    assert read_documents_by_id(spark, tmp_path, 1).first().token_ids == token_bytes(
        records[1][1]
    )
    with pytest.raises(Exception, match="frame 0 of the token file is damaged"):
        read_documents_by_id(spark, tmp_path, 0).collect()
