"""Tests that compare every query expressible in SQL with its DuckDB reference result."""

from __future__ import annotations

import pytest

from keyloom.plans import (
    credentials,
    credentials_sql,
    graphs,
    graphs_sql,
    history,
    history_sql,
    keyvalue,
    keyvalue_sql,
    matrix,
    matrix_sql,
    ratings,
    ratings_sql,
    rooms,
    rooms_sql,
)
from tests.support import assert_matches_sql

BATCH_QUERIES = {
    matrix.token_counts: matrix_sql.TOKEN_COUNTS,
    matrix.explode_tokens: matrix_sql.MATRIX_TOKENS,
    matrix.document_word_counts: matrix_sql.DOCUMENT_WORD_COUNTS,
    matrix.top_raters: matrix_sql.TOP_RATERS,
    matrix.top_rater_counts: matrix_sql.TOP_RATER_COUNTS,
    matrix.row_top_raters: matrix_sql.ROW_TOP_RATERS,
    matrix.total_ratings: matrix_sql.TOTAL_RATINGS,
    matrix.ratings_per_user: matrix_sql.RATINGS_PER_USER,
    matrix.ratings_per_active_user: matrix_sql.RATINGS_PER_ACTIVE_USER,
    matrix.pair_similarity: matrix_sql.PAIR_SIMILARITY,
    matrix.row_similarity: matrix_sql.ROW_SIMILARITY,
    matrix.diff_results: matrix_sql.TOP_RATER_DIFFERENCES,
    matrix.read_rating_matrix: matrix_sql.LINE_FAULTS,
    matrix.unpivot_ratings: matrix_sql.UNPIVOTED_RATINGS,
    matrix.rated_cells: matrix_sql.RATED_CELLS,
    matrix.merge_rating_lines: matrix_sql.MERGED_LINES,
    matrix.user_rating_profiles: matrix_sql.USER_RATING_PROFILES,
    matrix.top_similar_users: matrix_sql.TOP_SIMILAR_USERS,
    ratings.title_rating_stats: ratings_sql.TITLE_RATING_STATS,
    ratings.sparse_pair_similarity: ratings_sql.SPARSE_PAIR_SIMILARITY,
    ratings.top_similar_titles: ratings_sql.TOP_SIMILAR_TITLES,
    ratings.recommend_titles: ratings_sql.RECOMMENDED_TITLES,
    ratings.similar_title_clusters: ratings_sql.SIMILAR_TITLE_CLUSTERS,
    graphs.read_edge_list: graphs_sql.DISTINCT_EDGES,
    graphs.connected_components: graphs_sql.CONNECTED_COMPONENTS,
    graphs.component_summary: graphs_sql.COMPONENT_SUMMARY,
    graphs.incremental_components: graphs_sql.INCREMENTAL_COMPONENTS,
    graphs.read_component_labels: graphs_sql.COMPONENT_LABELS,
    graphs.canonical_labels: graphs_sql.CANONICAL_LABELS,
    graphs.component_members: graphs_sql.COMPONENT_MEMBERS,
    graphs.compare_partitions: graphs_sql.PARTITION_COMPARISON,
    graphs.partition_agreement: graphs_sql.PARTITION_AGREEMENT,
    graphs.sorted_output: graphs_sql.SORTED_LINES,
    keyvalue.replay_reads: keyvalue_sql.REPLAYED_READS,
    keyvalue.latest_by_key: keyvalue_sql.LATEST_WRITES,
    keyvalue.value_intervals: keyvalue_sql.VALUE_INTERVALS,
    keyvalue.snapshot_diff: keyvalue_sql.SNAPSHOT_DIFF,
    keyvalue.lookup_values: keyvalue_sql.LOOKED_UP_VALUES,
    keyvalue.backfill_snapshot: keyvalue_sql.BACKFILLED_SNAPSHOT,
    keyvalue.merge_versioned: keyvalue_sql.MERGED_VERSIONS,
    keyvalue.publish_replica_feed: keyvalue_sql.BOOTSTRAP_FEED,
    keyvalue.replica_divergence: keyvalue_sql.REPLICA_DIVERGENCE,
    keyvalue.stale_updates: keyvalue_sql.STALE_UPDATES,
    keyvalue.version_gaps: keyvalue_sql.VERSION_GAPS,
    history.operation_stats: history_sql.OPERATION_STATS,
    history.client_requests: history_sql.CLIENT_REQUESTS,
    history.outage_windows: history_sql.OUTAGE_WINDOWS,
    history.peak_concurrency: history_sql.PEAK_CONCURRENCY,
    history.validate_history: history_sql.HISTORY_PROBLEMS,
    history.history_audit: history_sql.AUDIT_SUMMARY,
    history.junk_reads: history_sql.JUNK_READS,
    history.linearizability_violations: history_sql.LINEARIZABILITY_VIOLATIONS,
    history.clock_slack_per_key: history_sql.CLOCK_SLACK,
    history.stale_reads: history_sql.STALE_READS,
    rooms.typed_changelog: rooms_sql.TYPED_CAPACITIES,
    rooms.rekey_changes: rooms_sql.ROOM_CHANGES,
    rooms.room_occupancy: rooms_sql.ROOM_OCCUPANCY,
    rooms.room_status: rooms_sql.ROOM_STATUS,
    rooms.overloaded_rooms: rooms_sql.OVERLOADED_ROOMS,
    rooms.capacity_alerts: rooms_sql.CAPACITY_ALERTS,
    rooms.alert_records: rooms_sql.ALERT_RECORDS,
    rooms.overload_episodes: rooms_sql.OVERLOAD_EPISODES,
    rooms.overload_exposure: rooms_sql.OVERLOAD_EXPOSURE,
    rooms.student_stays: rooms_sql.STUDENT_STAYS,
    rooms.room_flows: rooms_sql.ROOM_FLOWS,
    rooms.hourly_room_status: rooms_sql.HOURLY_ROOM_STATUS,
    credentials.audit_stored_hashes: credentials_sql.HASH_AUDIT,
}

STREAM_QUERIES = {
    matrix.stream_ratings_per_user: matrix_sql.RATINGS_PER_USER,
    ratings.stream_top_raters: ratings_sql.CURRENT_TOP_RATERS,
    ratings.stream_pair_similarity: ratings_sql.SPARSE_PAIR_SIMILARITY,
    graphs.stream_connected_components: graphs_sql.CONNECTED_COMPONENTS,
    keyvalue.stream_replicate: keyvalue_sql.REPLICA,
    keyvalue.stream_replay_reads: keyvalue_sql.READ_ANSWERS,
    keyvalue.stream_replica_feed: keyvalue_sql.FORWARDED_WRITES,
    keyvalue.rebuild_replica_feed: keyvalue_sql.BOOTSTRAP_FEED,
    keyvalue.failover_lookup: keyvalue_sql.FAILOVER_ANSWERS,
    keyvalue.rejoin_backups: keyvalue_sql.REJOINED_REPLICAS,
    history.stream_throughput: history_sql.THROUGHPUT,
    history.stream_history_audit: history_sql.KEY_VERDICTS,
    rooms.stream_typed_changelog: rooms_sql.FORWARDED_CAPACITIES,
    rooms.stream_latest_by_key: rooms_sql.CURRENT_ROOMS,
    rooms.stream_room_occupancy: rooms_sql.ROOM_OCCUPANCY,
    rooms.stream_hourly_arrivals: rooms_sql.HOURLY_ARRIVALS,
    rooms.stream_room_status: rooms_sql.ROOM_STATES,
    rooms.stream_capacity_alerts: rooms_sql.CAPACITY_ALERTS,
    rooms.stream_resume: rooms_sql.ALERTS_OF_BOTH_RUNS,
    rooms.reprocess_backlog: rooms_sql.BACKLOG_STAGES,
    rooms.align_changelogs: rooms_sql.ALIGNED_LOG,
    rooms.subscribe_alerts: rooms_sql.RECEIVED_ALERTS,
}


def assert_query_matches_sql(spark, data_dir):
    reference_sql = BATCH_QUERIES | STREAM_QUERIES
    return lambda query: assert_matches_sql(
        query(spark, data_dir), reference_sql[query], data_dir
    )


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_on_sample_tables(spark, medium_dir, all_cases_at_once, query):
    all_cases_at_once(assert_query_matches_sql(spark, medium_dir))


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_on_edge_case_tables(spark, awkward_dir, all_cases_at_once, query):
    all_cases_at_once(assert_query_matches_sql(spark, awkward_dir))


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_query_on_sample_tables(spark, small_dir, all_cases_at_once, query):
    all_cases_at_once(assert_query_matches_sql(spark, small_dir))
