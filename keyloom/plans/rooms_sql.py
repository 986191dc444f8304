"""DuckDB reference SQL that defines the expected results of the room queries."""

TYPED_CAPACITIES = """
SELECT seq, room, CASE WHEN room IS NOT NULL THEN number END AS capacity,
       CASE WHEN room IS NULL THEN 'no_key' WHEN text IS NULL THEN 'deleted'
            WHEN number IS NULL THEN 'invalid' ELSE 'set' END AS status
FROM (SELECT DISTINCT seq, room, capacity AS text,
             CASE WHEN regexp_full_match(capacity, '[+-]?[0-9]+')
                  THEN try_cast(capacity AS BIGINT) END AS number
      FROM capacity_log)
"""

FORWARDED_CAPACITIES = f"""
SELECT seq, room AS key, capacity::VARCHAR AS value
FROM ({TYPED_CAPACITIES}) WHERE status IN ('set', 'deleted')
"""

_MOVES = """
moves AS (
  SELECT *, lag(room) OVER (PARTITION BY student ORDER BY seq) AS previous
  FROM (SELECT DISTINCT * FROM student_log WHERE student IS NOT NULL)),
changes AS (
  SELECT seq, 0 AS step, previous AS room, student, -1 AS delta
  FROM moves WHERE previous IS NOT NULL
  UNION ALL SELECT seq, 1, room, student, 1 FROM moves WHERE room IS NOT NULL),
heads AS (SELECT room, sum(delta)::BIGINT AS occupancy FROM changes GROUP BY room)"""

_STATES = f"""{_MOVES},
limits AS (SELECT * FROM ({TYPED_CAPACITIES}) WHERE status IN ('set', 'deleted')),
running AS (
  SELECT room, seq, step, sum(delta) OVER w::BIGINT AS occupancy,
         max(seq) FILTER (step = 2) OVER w AS limit_seq
  FROM (SELECT room, seq, step, delta FROM changes UNION ALL SELECT room, seq, 2, NULL FROM limits)
  WINDOW w AS (PARTITION BY room ORDER BY seq, step)),
states AS (
  SELECT r.room, r.seq, step, occupancy, capacity,
         coalesce(occupancy > capacity, false) AS overloaded,
         lag(overloaded, 1, false) OVER (PARTITION BY r.room ORDER BY r.seq, step) AS was_overloaded
  FROM running r LEFT JOIN limits ON limits.seq = limit_seq)"""

ROOM_CHANGES = f"WITH {_MOVES} SELECT * FROM changes"

CURRENT_ROOMS = f"""
WITH {_MOVES}
SELECT student, room, seq FROM moves
QUALIFY seq = max(seq) OVER (PARTITION BY student) AND room IS NOT NULL
"""

ROOM_OCCUPANCY = f"WITH {_MOVES} SELECT * FROM heads"

ROOM_STATUS = f"""
WITH {_STATES}
SELECT room, occupancy, capacity
FROM heads FULL JOIN (
  SELECT * FROM limits QUALIFY seq = max(seq) OVER (PARTITION BY room) AND status = 'set'
) USING (room)
"""

OVERLOADED_ROOMS = f"SELECT * FROM ({ROOM_STATUS}) WHERE occupancy > capacity"

ROOM_STATES = f"WITH {_STATES} SELECT room, seq, step, occupancy, capacity FROM states"

CAPACITY_ALERTS = f"""
WITH {_STATES}
SELECT room, seq, step, CASE WHEN overloaded THEN occupancy::VARCHAR ELSE 'OK' END AS message
FROM states WHERE overloaded OR was_overloaded
"""

ALERT_RECORDS = (
    f"SELECT seq, step, room AS key, message AS value FROM ({CAPACITY_ALERTS})"
)

ALERTS_OF_BOTH_RUNS = f"""
SELECT unnest(['resumed', 'replayed']) AS run_name, * FROM ({CAPACITY_ALERTS})
"""

OVERLOAD_EPISODES = f"""
WITH {_STATES}
SELECT room, min(seq) AS start_seq, min(seq) FILTER (NOT overloaded) AS end_seq,
       count(*) FILTER (overloaded) AS alerts, max(occupancy) FILTER (overloaded) AS peak_occupancy
FROM (SELECT *, count(*) FILTER (NOT was_overloaded)
                  OVER (PARTITION BY room ORDER BY seq, step) AS episode
      FROM states WHERE overloaded OR was_overloaded)
GROUP BY room, episode
"""

STUDENT_STAYS = f"""
WITH {_MOVES},
runs AS (
  SELECT student, min(seq) AS entered_seq, room, count(*) AS records,
         arg_min(epoch_us(ts), seq) AS entered_us
  FROM (SELECT *, count(*) FILTER (room IS DISTINCT FROM previous)
                    OVER (PARTITION BY student ORDER BY seq) AS run
        FROM moves)
  GROUP BY student, run, room)
SELECT student, entered_seq, room, records, left_seq,
       CASE WHEN elapsed < 0 THEN 0 ELSE elapsed END AS duration_us
FROM (SELECT *, lead(entered_seq) OVER w AS left_seq,
             lead(entered_us) OVER w - entered_us AS elapsed
      FROM runs WINDOW w AS (PARTITION BY student ORDER BY entered_seq))
WHERE room IS NOT NULL
"""

ROOM_FLOWS = f"""
WITH {_MOVES}
SELECT previous AS from_room, room AS to_room, count(*) AS moves,
       count(DISTINCT student) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY room) AS inflow_share
FROM moves WHERE previous <> room GROUP BY previous, room
"""

HOURLY_ARRIVALS = f"""
WITH {_MOVES}
SELECT room, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, count(*) AS arrivals,
       count(DISTINCT student) AS students
FROM moves WHERE room IS NOT NULL GROUP BY ALL
"""

HOURLY_ROOM_STATUS = f"""
WITH {_STATES},
hours AS (
  SELECT unnest(generate_series(
    TIMESTAMP '2024-03-04 01:00:00', TIMESTAMP '2024-03-18 00:00:00', INTERVAL 1 HOUR)) AS as_of),
places AS (
  SELECT as_of, student, arg_max_null(room, seq) AS room
  FROM hours JOIN moves ON epoch_us(ts) < epoch_us(as_of) GROUP BY as_of, student),
caps AS (
  SELECT as_of, limits.room, arg_max_null(limits.capacity, seq) AS capacity
  FROM limits JOIN capacity_log USING (seq) JOIN hours ON epoch_us(ts) < epoch_us(as_of)
  GROUP BY as_of, limits.room)
SELECT room, as_of, count(*) AS occupancy, capacity,
       coalesce(count(*) > capacity, false) AS overloaded
FROM places LEFT JOIN caps USING (as_of, room) WHERE room IS NOT NULL GROUP BY room, as_of, capacity
"""

RECEIVED_ALERTS = f"""
SELECT room, row_number() OVER (PARTITION BY room ORDER BY seq, step) AS place, message
FROM ({CAPACITY_ALERTS})
"""

OVERLOAD_EXPOSURE = f"""
WITH {_STATES},
visits AS (
  SELECT student, room, seq, lead(seq) OVER (PARTITION BY student ORDER BY seq) AS left_seq
  FROM moves)
SELECT student, v.room, count(*) AS alerts, min(s.seq) AS first_seq,
       max(occupancy) AS peak_occupancy
FROM visits v JOIN states s ON s.room = v.room
WHERE overloaded AND (s.seq, s.step) >= (v.seq, 1) AND coalesce(s.seq < left_seq, true)
GROUP BY student, v.room
"""

_BOTH_LOGS = """
records AS (
  SELECT DISTINCT 'student' AS log_name, seq, student AS record_key, room AS record_value
  FROM student_log
  UNION ALL SELECT DISTINCT 'capacity', seq, room, capacity FROM capacity_log)"""

BACKLOG_STAGES = f"""
WITH {_STATES}, {_BOTH_LOGS},
staged AS (
  SELECT log_name, seq, ((row_number() OVER (ORDER BY seq, log_name DESC) - 1)
                         // ((count(*) OVER () + 7) // 8) + 1)::INT AS stage
  FROM records),
raised AS (
  SELECT stage, count(*) FILTER (overloaded OR was_overloaded) AS alerts,
         sum(overloaded::INT - was_overloaded::INT) AS change
  FROM states JOIN staged ON states.seq = staged.seq AND (step = 2) = (log_name = 'capacity')
  GROUP BY stage)
SELECT stage, last_seq, records, coalesce(alerts, 0) AS alerts,
       coalesce(sum(change) OVER (ORDER BY stage), 0)::BIGINT AS overloaded_rooms
FROM (SELECT stage, max(seq) AS last_seq, count(*) AS records FROM staged GROUP BY stage)
LEFT JOIN raised USING (stage)
"""

ALIGNED_LOG = f"""
WITH {_BOTH_LOGS},
arrivals AS (
  SELECT *, 4 * (row_number() OVER (PARTITION BY log_name ORDER BY seq) - 1)
            // count(*) OVER (PARTITION BY log_name) + 1 + (log_name = 'capacity')::INT AS round
  FROM records)
SELECT log_name, seq, record_key, record_value,
       greatest(coalesce(min(round) FILTER (log_name = 'student') OVER later, 4),
                coalesce(min(round) FILTER (log_name = 'capacity') OVER later, 5))::INT
         AS released_round,
       row_number() OVER (ORDER BY seq, log_name DESC) AS place
FROM arrivals WINDOW later AS (ORDER BY seq DESC)
"""
