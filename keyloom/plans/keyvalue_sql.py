"""DuckDB reference SQL for the key-value and replication queries."""

_LOG = """
writes AS (SELECT DISTINCT * FROM kv_log WHERE op = 'put' AND kv_value IS NOT NULL),
gets AS (SELECT DISTINCT seq, kv_key FROM kv_log WHERE op = 'get'),
latest AS (
  SELECT kv_key, arg_max(kv_value, seq) AS kv_value, max(seq) AS seq FROM writes GROUP BY kv_key)"""

_FEED = """
bulk AS (
  SELECT kv_key, arg_min(kv_value, seq) AS kv_value
  FROM replica_feed WHERE write_version IS NULL GROUP BY kv_key),
updates AS (SELECT DISTINCT * FROM replica_feed WHERE write_version IS NOT NULL),
winners AS (
  SELECT * FROM updates
  QUALIFY row_number() OVER (PARTITION BY kv_key ORDER BY write_version DESC, seq DESC) = 1),
backup AS (
  SELECT kv_key, coalesce(winners.kv_value, bulk.kv_value) AS kv_value,
         coalesce(write_version, -1) AS write_version,
         CASE WHEN winners.kv_value IS NULL THEN 'kept'
              WHEN bulk.kv_value IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
  FROM bulk FULL JOIN winners USING (kv_key))"""

REPLAYED_READS = f"""
WITH {_LOG}
SELECT g.seq, g.kv_key, coalesce(w.kv_value, '') AS kv_value, w.seq AS write_seq
FROM gets g ASOF LEFT JOIN writes w ON g.kv_key = w.kv_key AND g.seq > w.seq
"""

READ_ANSWERS = f"SELECT seq, kv_key, kv_value FROM ({REPLAYED_READS})"

LATEST_WRITES = f"WITH {_LOG} SELECT * FROM latest"

VALUE_INTERVALS = f"""
WITH {_LOG},
intervals AS (
  SELECT kv_key, kv_value, seq AS from_seq,
         lead(seq) OVER (PARTITION BY kv_key ORDER BY seq) AS to_seq
  FROM (SELECT * FROM writes
        QUALIFY kv_value IS DISTINCT FROM lag(kv_value) OVER (PARTITION BY kv_key ORDER BY seq))),
calls AS (SELECT seq, kv_key, true AS is_write FROM writes UNION ALL SELECT *, false FROM gets)
SELECT i.kv_key, from_seq, to_seq, kv_value,
       count(*) FILTER (is_write) AS writes, count(*) FILTER (NOT is_write) AS gets
FROM calls c ASOF JOIN intervals i ON c.kv_key = i.kv_key AND c.seq >= from_seq GROUP BY ALL
"""

SNAPSHOT_DIFF = f"""
WITH {_LOG}
SELECT kv_key, CASE WHEN old_value IS NULL THEN 'added' ELSE 'changed' END AS kind,
       old_value, new_value
FROM (SELECT kv_key,
             arg_max(kv_value, seq) FILTER (ts < TIMESTAMPTZ '2024-03-08 00:00:00+00') AS old_value,
             arg_max(kv_value, seq) AS new_value
      FROM writes WHERE ts < TIMESTAMPTZ '2024-03-15 00:00:00+00' GROUP BY kv_key)
WHERE old_value IS DISTINCT FROM new_value
"""

LOOKED_UP_VALUES = f"""
WITH {_LOG}, {_FEED}
SELECT seq, kv_key, coalesce(kv_value, '') AS kv_value, bulk.kv_value IS NOT NULL AS found
FROM gets LEFT JOIN bulk USING (kv_key)
"""

BACKFILLED_SNAPSHOT = f"""
WITH {_LOG}, {_FEED}
SELECT kv_key, kv_value, 'target' AS origin FROM latest
UNION ALL SELECT kv_key, kv_value, 'incoming' FROM bulk ANTI JOIN latest USING (kv_key)
"""

MERGED_VERSIONS = f"WITH {_FEED} SELECT * FROM backup"

REPLICA = f"WITH {_FEED} SELECT kv_key, kv_value, write_version FROM backup"

BOOTSTRAP_FEED = f"""
WITH {_LOG},
live AS (
  SELECT * FROM writes
  WHERE seq >= (SELECT min(seq) FROM kv_log WHERE ts >= TIMESTAMPTZ '2024-03-07 00:00:00+00'))
SELECT seq, kv_key, kv_value, row_number() OVER (ORDER BY seq) AS write_version FROM live
UNION ALL
SELECT max(seq), kv_key, arg_max(kv_value, seq), NULL
FROM writes ANTI JOIN live USING (seq) GROUP BY kv_key
"""

REPLICA_DIVERGENCE = f"""
WITH {_LOG}, {_FEED}
SELECT kv_key,
       CASE WHEN backup.kv_value IS NULL THEN 'missing'
            WHEN latest.kv_value IS NULL THEN 'extra' ELSE 'different' END AS kind,
       latest.kv_value AS primary_value, backup.kv_value AS replica_value
FROM latest FULL JOIN backup USING (kv_key) WHERE latest.kv_value IS DISTINCT FROM backup.kv_value
"""

STALE_UPDATES = f"""
WITH {_FEED}
SELECT seq, kv_key, write_version,
       max(write_version) OVER (PARTITION BY kv_key ORDER BY seq) AS stored_version
FROM updates QUALIFY write_version < stored_version
"""

VERSION_GAPS = """
SELECT lag(v, 1, 0) OVER (ORDER BY v) + 1 AS first_missing, v - 1 AS last_missing,
       v - first_missing AS missing
FROM (SELECT DISTINCT write_version AS v FROM replica_feed WHERE write_version >= 1)
QUALIFY missing > 0
"""

FORWARDED_WRITES = f"""
WITH {_LOG}
SELECT seq, kv_key, kv_value, row_number() OVER (ORDER BY seq) AS write_version FROM writes
"""

FAILOVER_ANSWERS = f"""
SELECT kv_key, coalesce(arg_max(kv_value, seq), '') AS kv_value,
       max(coalesce(write_version, -1)) FILTER (seq IS NOT NULL) AS write_version,
       count(seq) > 0 AS found
FROM (SELECT DISTINCT kv_key FROM kv_log) LEFT JOIN ({BOOTSTRAP_FEED}) USING (kv_key)
GROUP BY kv_key
"""

REJOINED_REPLICAS = f"""
WITH {_LOG},
cuts AS (
  SELECT min(seq) AS cut FROM kv_log JOIN (SELECT unnest([6, 8, 11, 13, 15]) AS day)
    ON ts >= make_timestamptz(2024, 3, day, 0, 0, 0, 'UTC')
  GROUP BY day),
periods AS (SELECT *, (SELECT count(*) FROM cuts WHERE cut <= seq) AS period FROM writes),
numbered AS (
  SELECT *, count(*) FILTER (period IN (1, 3, 5)) OVER (PARTITION BY period < 2 ORDER BY seq) AS n
  FROM periods)
SELECT node, kv_key, arg_max(kv_value, seq) AS kv_value,
       max(CASE WHEN period = attached THEN n ELSE -1 END) AS write_version
FROM numbered JOIN (VALUES (2, 1), (3, 3), (4, 5)) AS backups(node, attached) ON period <= attached
GROUP BY node, kv_key
"""
