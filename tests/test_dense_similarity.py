"""Tests that all-pairs similarity output is exact under any partitioning and compact on disk."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from keyloom.jobs import ratings
from keyloom.settings import PLAIN_PAIR_BYTES
from keyloom.sources.matrix import parse_matrix
from tests.support import frame, rows, write_text

EDGE_CASE_TITLES = [
    "",
    "",
    "a",
    "a",
    "a",
    "a ",
    '"b"',
    "é",
    "\ufeffc",
    "\uffff",
    "\U0001f3ac",
]


def generate_matrix_lines(num_titles, num_users=30):
    """Generate synthetic rating lines, including duplicate titles, a duplicate line and unrated lines."""
    rng = random.Random(num_titles)
    titles = [
        f"The film number {index}" for index in range(num_titles)
    ] + EDGE_CASE_TITLES
    cells = ["", "", "", "1", "2", "3", "4", "5", "05", "n/a"]
    lines = [",".join([title, *rng.choices(cells, k=num_users)]) for title in titles]
    return [*lines, "", "unrated", lines[0]]


def line_pairs(lines):
    records = sorted(line.split(",") for line in lines)
    return sorted(
        (left[0], right[0], sum(a == b != "" for a, b in zip(left[1:], right[1:])))
        for left, right in itertools.combinations(records, 2)
        if left[0] != right[0]
    )


def merged_pairs(lines):
    sums = Counter()
    for title_a, title_b, similarity in line_pairs(lines):
        sums[title_a, title_b] += similarity
    return sorted((*pair, similarity) for pair, similarity in sums.items())


def read_output_lines(folder):
    """Return sorted lines from plain or compressed part files, stripping any leading UTF-8 BOM."""
    texts = (
        pa.input_stream(part).read().decode("utf-8-sig")
        for part in folder.glob("part-*")
    )
    return sorted("".join(texts).split("\n")[:-1])


def wide_matrix(spark, lines):
    return parse_matrix(frame(spark, zip(lines), "line string"))


@pytest.mark.parametrize(
    ("job", "pairs_of"),
    [(ratings.pair_similarity, merged_pairs), (ratings.row_similarity, line_pairs)],
)
def test_large_output_is_compressed_with_identical_lines(
    spark, tmp_path, settings, job, pairs_of
):
    lines = generate_matrix_lines(300)
    input_path = write_text(tmp_path / "in.txt", "\n".join(lines))
    output_path = tmp_path / "out"
    expected = sorted(",".join(map(str, pair)) for pair in pairs_of(lines))
    job(spark, input_path, str(output_path))
    assert {part.suffix for part in output_path.glob("part-*")} == {".txt"}
    assert read_output_lines(output_path) == expected
    uncompressed_bytes = sum(part.stat().st_size for part in output_path.glob("part-*"))

    # The split size is below the file size, so the reader must treat the files as non-splittable.
    settings(
        {
            PLAIN_PAIR_BYTES: uncompressed_bytes // 2,
            "spark.sql.files.maxPartitionBytes": 4096,
        }
    )
    assert rows(job(spark, input_path, str(output_path))) == pairs_of(lines)
    assert (
        sum(part.stat().st_size for part in output_path.glob("part-*"))
        < uncompressed_bytes / 8
    )
    assert read_output_lines(output_path) == expected
    assert rows(spark.read.text(str(output_path))) == list(zip(expected))
