"""DuckDB reference SQL for the history queries, using pairwise comparison of values."""

# Timestamps are cast to 128-bit integers so that 10 ** 30 can be used as a sentinel for infinity.
_ZONES = """
seen AS (
  SELECT op_id, op, kv_key, kv_value, start_us::HUGEINT AS start_us,
         coalesce(end_us, 1e30::HUGEINT) AS end_us
  FROM kv_history
  WHERE kv_value IS NOT NULL AND (op = 'put' OR op = 'get' AND end_us IS NOT NULL)),
calls AS (
  SELECT * FROM seen
  UNION ALL SELECT DISTINCT NULL, 'put', kv_key, '', -1e30::HUGEINT, -1e30::HUGEINT FROM seen),
puts AS (SELECT * FROM calls WHERE op = 'put'),
junk AS (SELECT * FROM calls ANTI JOIN puts USING (kv_key, kv_value)),
zones AS (
  SELECT kv_key, kv_value, min(end_us) AS lo, max(start_us) AS hi,
         min(start_us) FILTER (op = 'put') - min(end_us) FILTER (op = 'get') AS too_early,
         max(end_us) FILTER (op = 'put') AS settled
  FROM calls GROUP BY kv_key, kv_value HAVING bool_or(op = 'put')),
faults AS (
  SELECT kv_key, kv_value, 'read_before_write' AS reason, too_early AS slack
  FROM zones WHERE too_early > 0
  UNION ALL
  SELECT kv_key, a.kv_value, 'order_conflict', max(least(a.hi - b.lo, b.hi - a.lo))
  FROM zones a JOIN zones b USING (kv_key)
  WHERE a.kv_value <> b.kv_value AND b.lo < a.hi AND b.hi > a.lo GROUP BY kv_key, a.kv_value)"""

KEY_VERDICTS = f"""
WITH {_ZONES}
SELECT *, junk_reads + violating_values = 0 AS linearizable
FROM (SELECT kv_key, (SELECT count(*) FROM junk WHERE kv_key = k.kv_key) AS junk_reads,
             (SELECT count(DISTINCT kv_value) FROM faults WHERE kv_key = k.kv_key)
               AS violating_values
      FROM (SELECT DISTINCT kv_key FROM seen) k)
"""

AUDIT_SUMMARY = f"""
SELECT coalesce(sum(junk_reads), 0)::BIGINT AS junk_reads,
       coalesce(sum(violating_values), 0)::BIGINT AS violating_values,
       count(*) AS bad_keys, count(*) = 0 AS linearizable
FROM ({KEY_VERDICTS}) v WHERE NOT v.linearizable
"""

JUNK_READS = f"""
WITH {_ZONES}
SELECT op_id, thread_id, kv_key, kv_value, start_us, end_us
FROM kv_history SEMI JOIN junk USING (op_id)
"""

LINEARIZABILITY_VIOLATIONS = (
    f"WITH {_ZONES} SELECT kv_key, kv_value, reason FROM faults"
)

CLOCK_SLACK = f"WITH {_ZONES} SELECT kv_key, max(slack)::BIGINT AS slack_us FROM faults GROUP BY 1"

STALE_READS = f"""
WITH {_ZONES}
SELECT g.op_id, g.kv_key, g.kv_value, max(g.start_us - p.end_us)::BIGINT AS staleness_us
FROM calls g JOIN zones USING (kv_key, kv_value) JOIN puts p USING (kv_key)
WHERE g.op = 'get' AND p.kv_value <> g.kv_value AND p.start_us > settled AND p.end_us < g.start_us
GROUP BY ALL
"""

OPERATION_STATS = """
SELECT count(end_us) AS ops, count(*) - count(end_us) AS failed,
       CASE WHEN max(end_us) > min(start_us)
            THEN count(end_us) * 1000000 // (max(end_us) - min(start_us)) END AS ops_per_s,
       (sum(end_us - start_us) // (10 * count(end_us))) / 100 AS avg_latency_ms
FROM kv_history
"""

THROUGHPUT = """
SELECT floor(start_us / 1000000)::BIGINT AS epoch_second, op, count(end_us) AS completed,
       count(*) - count(end_us) AS failed, avg(end_us - start_us) AS mean_latency_us,
       max(end_us - start_us) AS max_latency_us
FROM kv_history GROUP BY 1, 2
"""

OUTAGE_WINDOWS = """
SELECT *, (SELECT count(*) FROM kv_history
           WHERE end_us IS NULL AND start_us >= from_us AND start_us < to_us) AS failed_calls
FROM (SELECT lag(end_us) OVER (ORDER BY end_us) AS from_us, end_us AS to_us,
             to_us - from_us AS duration_us
      FROM kv_history WHERE end_us IS NOT NULL QUALIFY duration_us >= 250000)
"""

PEAK_CONCURRENCY = """
WITH calls AS (SELECT * FROM kv_history WHERE end_us > start_us),
loads AS (
  SELECT a.op_id, a.start_us, count(*) AS in_flight
  FROM calls a JOIN calls b ON b.start_us <= a.start_us AND a.start_us < b.end_us GROUP BY ALL)
SELECT floor(start_us / 1000000)::BIGINT AS epoch_second, count(*) AS started,
       max(in_flight) AS peak, first(start_us ORDER BY in_flight DESC, start_us) AS peak_us
FROM loads GROUP BY 1
"""

HISTORY_PROBLEMS = """
SELECT op_id, 'no_response' AS problem FROM kv_history WHERE end_us IS NULL
UNION ALL SELECT op_id, 'ends_before_start' FROM kv_history WHERE end_us < start_us
UNION ALL SELECT op_id, 'thread_overlap' FROM kv_history
  QUALIFY start_us < max(end_us) OVER (PARTITION BY thread_id ORDER BY start_us, op_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL SELECT op_id, 'repeated_value' FROM kv_history WHERE op = 'put' AND kv_value IS NOT NULL
  QUALIFY kv_value = '' OR count(*) OVER (PARTITION BY kv_key, kv_value) > 1
"""

CLIENT_REQUESTS = """
WITH calls AS (
  SELECT *, row_number() OVER w AS place, lag(end_us IS NULL, 1, false) OVER w AS is_retry
  FROM kv_history WINDOW w AS (PARTITION BY thread_id ORDER BY start_us, op_id))
SELECT opening.op_id, opening.thread_id, opening.start_us, count(*) AS attempts,
       max(calls.end_us) - opening.start_us AS wait_us
FROM calls ASOF JOIN (FROM calls WHERE NOT is_retry) opening USING (thread_id, place)
GROUP BY opening.op_id, opening.thread_id, opening.start_us
"""
