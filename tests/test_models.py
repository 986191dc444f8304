"""Tests that validate trained models against exact solutions or held-out ratings."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from keyloom.errors import ConvergenceError
from keyloom.operators.biases import bias_adjusted_ratings
from keyloom.operators.neighbours import similar_title_clusters, top_similar_titles
from keyloom.operators.overlap import exact_overlaps
from keyloom.operators.ratings import current_ratings
from keyloom.plans import matrix, ratings, ratings_sql
from keyloom.settings import TILE_ROWS
from keyloom.sources.tables import load
from tests.support import frame, rows, run_sql, write_data_dir


def split_ratings(spark, data_dir):
    """Split current ratings into training and held-out lists of (title, user_id, rating)."""
    current = rows(current_ratings(load(spark, data_dir, "rating_log")))
    training = [row[:3] for row in current if row[3] % 7 != 0]
    return training, [row[:3] for row in current if row[3] % 7 == 0]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_biases_match_closed_form_ridge_solution(
    spark, request, split_everything, tables
):
    data_dir = request.getfixturevalue(tables)
    titles, users, values = zip(*itertools.chain(*split_ratings(spark, data_dir)))
    columns = {name: index for index, name in enumerate({*titles, *users})}
    design = np.zeros((len(values), len(columns)))
    for names in (titles, users):
        design[range(len(values)), [columns[name] for name in names]] = 1
    mean = np.mean(values)
    normal_matrix = design.T @ design + 10 * np.eye(len(columns))
    biases = np.linalg.solve(normal_matrix, design.T @ (values - mean))
    assert rows(ratings.bias_adjusted_ratings(spark, data_dir)) == [
        (title, count, pytest.approx(mean + biases[columns[title]], abs=1e-9))
        for title, count in sorted(Counter(titles).items())
    ]


def test_unconverged_biases_raise_convergence_error(spark, small_dir):
    with pytest.raises(ConvergenceError):
        bias_adjusted_ratings(
            current_ratings(load(spark, small_dir, "rating_log")), max_passes=1
        )


def test_predictions_beat_title_means_on_held_out_ratings(spark, medium_dir):
    training, held_out = split_ratings(spark, medium_dir)
    by_title = defaultdict(list)
    for title, _, rating in training:
        by_title[title].append(rating)
    all_ratings = [rating for _, _, rating in training]
    baseline = [
        np.mean(by_title.get(title, all_ratings)) - rating
        for title, _, rating in held_out
    ]
    result = rows(ratings.predict_ratings(spark, medium_dir))
    assert [row[:3] for row in result] == held_out
    errors = [predicted - rating for *_, rating, predicted in result]
    assert np.linalg.norm(errors) < 0.85 * np.linalg.norm(baseline)


def test_predictions_handle_cold_start_without_leaking_held_out_ratings(
    spark, tmp_path
):
    training = [(1, "a", 1, 5), (2, "a", 2, 5), (3, "b", 1, 1)]
    held_out_pairs = [(7, "b", 2), (14, "unseen", 1), (21, "a", 99), (28, "unseen", 99)]
    predictions = []
    for held_out_rating in (1, 5):
        log = training + [(*pair, held_out_rating) for pair in held_out_pairs]
        data_dir = write_data_dir(tmp_path / str(held_out_rating), rating_log=log)
        predictions.append(
            [row[3] for row in rows(ratings.predict_ratings(spark, data_dir))]
        )
    assert predictions[0] == pytest.approx(predictions[1])
    assert len(predictions[0]) == 4 and all(1 <= value <= 5 for value in predictions[0])


def validate_recommendations(spark, data_dir):
    """Validate each top-k list; return the model and popularity-baseline (title, user_id) sets."""
    training, _ = split_ratings(spark, data_dir)
    rated = {row[:2] for row in training}
    rater_counts = Counter(title for title, _ in rated)
    titles_by_popularity = sorted(
        rater_counts, key=lambda title: (-rater_counts[title], title)
    )
    user_recs = defaultdict(list)
    for user, *entry in rows(ratings.learned_recommendations(spark, data_dir)):
        user_recs[user].append(entry)
    users = {user for _, user in rated}
    assert set(user_recs) <= users
    baseline = set()
    for user in users:
        candidates = [
            title for title in titles_by_popularity if (title, user) not in rated
        ]
        ranks, titles, scores = (
            zip(*user_recs[user]) if user_recs[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(titles) & set(candidates)) == len(titles)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        baseline |= {(title, user) for title in candidates[:10]}
    return {
        (title, user) for user in user_recs for _, title, _ in user_recs[user]
    }, baseline


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    recommended, baseline = validate_recommendations(spark, medium_dir)
    held_out_pairs = {row[:2] for row in split_ratings(spark, medium_dir)[1]}
    assert len(recommended & held_out_pairs) > 1.3 * len(baseline & held_out_pairs)


def test_recommendations_are_complete_on_edge_case_tables(
    spark, awkward_dir, split_everything
):
    validate_recommendations(spark, awkward_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_audience_segments_reduce_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audiences = {
        line_id: tuple(index for index, cell in enumerate(line.split(",")[1:]) if cell)
        for line_id, line in rows(load(spark, data_dir, "rating_lines"))
    }
    line_ids, _, segments = zip(*rows(matrix.cluster_title_audiences(spark, data_dir)))
    assert list(line_ids) == [line_id for line_id in audiences if audiences[line_id]]
    assert set(segments) <= set(range(8))
    clustered_audiences = [audiences[line_id] for line_id in line_ids]
    assert len(set(zip(clustered_audiences, segments))) == len(set(clustered_audiences))

    vectors = np.zeros(
        (len(clustered_audiences), max(map(max, clustered_audiences)) + 1)
    )
    for vector, audience in zip(vectors, clustered_audiences):
        vector[list(audience)] = len(audience) ** -0.5

    def compute_sse(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    within_sse = sum(
        compute_sse(vectors[np.equal(segments, segment)]) for segment in set(segments)
    )
    assert within_sse < 0.85 * compute_sse(vectors)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2), Fraction(4, 5)])
def test_prefix_filter_has_no_false_negatives(spark, settings, threshold):
    settings({TILE_ROWS: 64})
    rng = Random(0)
    bases = [rng.sample(range(80), size) for size in (2, 3, 5, 9, 20, 40)]
    sets = [
        {f for f in base if rng.random() < 0.9} | {rng.randrange(80)}
        for base in bases * 12
    ]
    records = [
        (item, len(features), f) for item, features in enumerate(sets) for f in features
    ]
    expected = [
        (item_a, item_b, len(a & b) / len(a | b))
        for (item_a, a), (item_b, b) in itertools.combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    item_features = frame(spark, records, "item int, size bigint, feature int")
    assert rows(exact_overlaps(item_features, threshold)) == expected


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_similar_titles_has_high_recall(
    spark, request, split_everything, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = set(rows(run_sql(data_dir, ratings_sql.OVERLAPPING_TITLES)))
    actual = rows(ratings.approx_similar_titles(spark, data_dir))
    assert len(actual) == len(exact.intersection(actual)) >= 0.95 * len(exact) > 0


def test_very_wide_row_avoids_all_pairs_user_join(spark, tmp_path):
    lines = ["wide" + ",5" * 50_000, "narrow,,,1,,,,01"]
    data_dir = write_data_dir(tmp_path, rating_lines=enumerate(lines))
    nearest = matrix.top_similar_users(spark, data_dir)
    expected = [(7, 2), *((user, 1) for user in (1, 2, 4, 5, 6, 8, 9, 10, 11))]
    assert [row[2:] for row in rows(nearest.filter("user_id = 3"))] == expected


def test_user_rating_every_title_avoids_all_pairs_title_join(spark):
    """An all-pairs self-join of these titles would produce five billion rows."""
    titles = spark.range(100_000).select(
        F.format_string("t%06d", "id").alias("title"), "id"
    )
    raters = F.explode(F.array(F.lit(-1), F.floor(F.col("id") / 2))).alias("user_id")
    current = titles.select("title", raters, F.lit(5).alias("rating"))
    nearest = top_similar_titles(current, count=3).filter("title = 't000500'")
    assert rows(nearest.drop("title")) == [
        (1, "t000501", 2),
        (2, "t000000", 1),
        (3, "t000001", 1),
    ]
    assert rows(similar_title_clusters(current).groupBy("cluster_size").count()) == [
        (2, 100_000)
    ]


@pytest.mark.parametrize("heavy_raters", [10, 30])
def test_top_k_is_exact_for_heavy_raters_with_varied_ratings(
    spark, settings, heavy_raters
):
    settings({TILE_ROWS: 16})
    rng = np.random.default_rng(heavy_raters)
    sparse_ratings = rng.integers(1, 3, (600, 80)) * (rng.random((600, 80)) < 0.03)
    values = np.hstack([rng.integers(1, 6, (600, heavy_raters)), sparse_ratings])
    values[550:] = values[0]
    records = [
        (f"t{row:03d}", user, values[row, user])
        for row, user in zip(*np.nonzero(values))
    ]
    expected = []
    for row, title_ratings in enumerate(values):
        scores = ((values == title_ratings) & (title_ratings > 0)).sum(axis=1)
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != row][:10]
        expected += [
            (f"t{row:03d}", n, f"t{i:03d}", scores[i]) for n, i in enumerate(top_k, 1)
        ]
    current = frame(spark, records, "title string, user_id bigint, rating int")
    assert rows(top_similar_titles(current)) == expected


def test_wide_matrix_uses_one_feature_dimension_per_user(spark, tmp_path, monkeypatch):
    models, fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans, "fit", lambda *args: models.append(fit(*args)) or models[0]
    )
    lines = ["first,5", "last" + "," * 40_000 + "5"]
    data_dir = write_data_dir(tmp_path, rating_lines=enumerate(lines))
    assert (
        len({row[2] for row in rows(matrix.cluster_title_audiences(spark, data_dir))})
        == 2
    )
    assert sorted(np.argmax(centroid) for centroid in models[0].clusterCenters()) == [
        0,
        39_999,
    ]
