"""End-to-end tests for the rating matrix jobs with text input and output."""

from __future__ import annotations

import pytest

from keyloom.errors import MalformedInputError
from keyloom.jobs import outputs, ratings
from keyloom.sources.schemas import NUMBERED_LINES
from tests.support import frame, rows, text_lines, write_parquet, write_text

# A worked example of three titles and six users.
FILMS = "Apocalypto,3,5,4,,5,4\nApollo 13,,,4,5,,5\nThe Lord of The Rings,5,4,4,,3,2\n"
FILM_RATERS = ["Apocalypto,2,5", "Apollo 13,4,6", "The Lord of The Rings,1"]
FILM_COUNTS = ["1,2", "2,2", "3,3", "4,1", "5,2", "6,3"]
FILM_PAIRS = [
    "Apocalypto,Apollo 13,1",
    "Apocalypto,The Lord of The Rings,1",
    "Apollo 13,The Lord of The Rings,1",
]
# Covers an unrated title, a user with no ratings, a short row and ratings below 1.
RAGGED_MATRIX = "A,5,5,1,\nB,,,,\nC,5,5\nD,0,-1,0,\n"
DUPLICATE_TITLE_MATRIX = "A,5,05\nA,5,1\nB,5,5\n"


@pytest.mark.parametrize(
    ("job", "matrix", "expected"),
    [
        (ratings.top_raters, FILMS, FILM_RATERS),
        (ratings.row_top_raters, FILMS, FILM_RATERS),
        (ratings.total_ratings, FILMS, ["13"]),
        (ratings.ratings_per_user, FILMS, FILM_COUNTS),
        (ratings.ratings_per_active_user, FILMS, FILM_COUNTS),
        (ratings.pair_similarity, FILMS, FILM_PAIRS),
        (ratings.row_similarity, FILMS, FILM_PAIRS),
        (ratings.top_raters, RAGGED_MATRIX, ["A,1,2", "C,1,2", "D,1,3"]),
        (ratings.ratings_per_user, RAGGED_MATRIX, ["1,3", "2,3", "3,2", "4,0"]),
        (ratings.ratings_per_active_user, RAGGED_MATRIX, ["1,3", "2,3", "3,2"]),
        (
            ratings.pair_similarity,
            RAGGED_MATRIX,
            ["A,B,0", "A,C,2", "A,D,0", "B,C,0", "B,D,0", "C,D,0"],
        ),
        (ratings.top_raters, DUPLICATE_TITLE_MATRIX, ["A,1,1,2", "B,1,2"]),
        (ratings.row_top_raters, DUPLICATE_TITLE_MATRIX, ["A,1", "A,1,2", "B,1,2"]),
        (ratings.pair_similarity, DUPLICATE_TITLE_MATRIX, ["A,B,2"]),
        (ratings.row_similarity, DUPLICATE_TITLE_MATRIX, ["A,B,1", "A,B,1"]),
        (ratings.total_ratings, "", ["0"]),
        (ratings.token_counts, ",a,,a,,\n,,,\n\n", [",3", "a,2"]),
    ],
)
def test_job_writes_the_expected_lines(spark, tmp_path, job, matrix, expected):
    job(spark, write_text(tmp_path / "in.txt", matrix), str(tmp_path / "out"))
    assert sorted(text_lines(tmp_path / "out")) == expected


def test_total_ratings_overwrites_output_with_a_single_file(spark, tmp_path):
    output = tmp_path / "out"
    ratings.ratings_per_user(spark, write_text(tmp_path / "a.txt", FILMS), str(output))
    ratings.total_ratings(
        spark, write_text(tmp_path / "b.txt", RAGGED_MATRIX), str(output)
    )
    assert len(list(output.glob("part-*"))) == 1
    assert text_lines(output) == ["8"]


@pytest.mark.parametrize(
    "job", [ratings.top_raters, ratings.row_top_raters, ratings.load_matrix]
)
def test_strict_jobs_fail_before_writing(spark, tmp_path, job):
    with pytest.raises(MalformedInputError):
        job(
            spark,
            write_text(tmp_path / "in.txt", "A,4.5\n"),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_unpivot_writes_only_rated_cells(spark, tmp_path):
    source = write_parquet(tmp_path / "in.parquet", [(1, "A,,+5,n/a")], NUMBERED_LINES)
    assert ratings.unpivot_matrix(spark, source, str(tmp_path / "out")).count() == 3
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [("A", 2, 5)]
    with pytest.raises(MalformedInputError):
        ratings.unpivot_matrix(spark, source, str(tmp_path / "out"), strict=True)


def test_merge_matrix_is_idempotent(spark, tmp_path):
    lines = ["A,1,2", "B", "A,+3,x,04", ""]
    for attempt in ("first", "second"):
        source = write_parquet(
            tmp_path / f"{attempt}.parquet", enumerate(lines), NUMBERED_LINES
        )
        ratings.merge_matrix(spark, source, str(tmp_path / attempt))
        lines = sorted(text_lines(tmp_path / attempt))
        assert lines == [",,,", "A,3,2,4", "B,,,"]


def test_output_is_globally_sorted_in_file_name_order(
    spark, tmp_path, settings, split_everything
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    lines = [str(number * 37 % 100) for number in range(150)] + ["", "é"]
    source = write_text(tmp_path / "in.txt", "\n".join(lines))
    outputs.sort_output(spark, source, str(tmp_path / "one"))
    assert text_lines(tmp_path / "one") == sorted(lines)

    records = [(run, line) for run in "xy" for line in lines]
    runs_df = frame(spark, records, "run_name string, line string")
    outputs.write_sorted_runs(runs_df, str(tmp_path / "runs"))
    for run in "xy":
        partition_dir = tmp_path / "runs" / f"run_name={run}"
        assert len(list(partition_dir.glob("part-*"))) > 1
        assert text_lines(partition_dir) == sorted(lines)
