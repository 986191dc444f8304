"""DuckDB reference SQL for the matrix queries."""

_CELLS = """
lines AS (
  SELECT line_id, string_split(line, ',')[1] AS title, string_split(line, ',')[2:] AS cells
  FROM rating_lines),
texts AS (
  SELECT line_id, title, generate_subscripts(cells, 1)::INTEGER AS user_id, unnest(cells) AS cell
  FROM lines),
cells AS (
  SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+')
                 THEN try_cast(cell AS INTEGER) END AS rating
  FROM texts),
rated AS (SELECT * FROM cells WHERE rating IS NOT NULL)"""

_TOKENS = """
SELECT unnest(string_split(rtrim(line, '{sep}'), '{sep}')) AS token
FROM {lines} WHERE line = '' OR rtrim(line, '{sep}') <> ''
"""
_WORDS = _TOKENS.format(
    sep=" ", lines="(SELECT unnest(string_split(text, chr(10))) AS line FROM documents)"
)

MATRIX_TOKENS = _TOKENS.format(sep=",", lines="rating_lines")

TOKEN_COUNTS = (
    f"SELECT token, count(*) AS occurrences FROM ({MATRIX_TOKENS}) GROUP BY token"
)

DOCUMENT_WORD_COUNTS = (
    f"SELECT token, count(*) AS occurrences FROM ({_WORDS}) GROUP BY token"
)

TOP_RATERS = f"""
WITH {_CELLS}
SELECT title, rating AS max_rating, string_agg(user_id, ',' ORDER BY user_id) AS users
FROM (SELECT * FROM rated QUALIFY rating = max(rating) OVER (PARTITION BY title))
GROUP BY title, rating
"""

TOP_RATER_COUNTS = f"""
WITH {_CELLS}
SELECT title, rating AS max_rating, user_id, count(*) AS lines
FROM (SELECT * FROM rated QUALIFY rating = max(rating) OVER (PARTITION BY title)) GROUP BY ALL
"""

ROW_TOP_RATERS = f"""
WITH {_CELLS}
SELECT title, rating AS max_rating, string_agg(user_id, ',' ORDER BY user_id) AS users
FROM (SELECT * FROM rated QUALIFY rating = max(rating) OVER (PARTITION BY line_id))
GROUP BY line_id, title, rating
"""

TOP_RATER_DIFFERENCES = f"""
SELECT title || ',' || users AS line,
       CASE WHEN sum(sign) > 0 THEN 'per_line' ELSE 'merged' END AS side,
       abs(sum(sign))::BIGINT AS surplus
FROM (SELECT *, 1 AS sign FROM ({ROW_TOP_RATERS}) UNION ALL SELECT *, -1 FROM ({TOP_RATERS}))
GROUP BY 1 HAVING sum(sign) <> 0
"""

TOTAL_RATINGS = f"WITH {_CELLS} SELECT count(*) AS total FROM cells WHERE cell <> ''"

RATINGS_PER_USER = f"""
WITH {_CELLS}
SELECT user_id, count(*) FILTER (cell <> '') AS ratings FROM cells GROUP BY user_id
"""

RATINGS_PER_ACTIVE_USER = f"SELECT * FROM ({RATINGS_PER_USER}) WHERE ratings > 0"

ROW_SIMILARITY = f"""
WITH {_CELLS},
filled AS (SELECT * FROM texts WHERE cell <> ''),
agreements AS (
  SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS similarity
  FROM filled a JOIN filled b USING (user_id, cell) GROUP BY ALL)
SELECT a.title AS title_a, b.title AS title_b, coalesce(similarity, 0) AS similarity
FROM lines a JOIN lines b ON a.title < b.title
LEFT JOIN agreements ON line_a = a.line_id AND line_b = b.line_id
"""

PAIR_SIMILARITY = f"""
SELECT title_a, title_b, sum(similarity)::BIGINT AS similarity FROM ({ROW_SIMILARITY}) GROUP BY ALL
"""

LINE_FAULTS = f"""
WITH {_CELLS},
counts AS (
  SELECT line_id, count(rating) AS ratings, count(*) FILTER (cell <> '' AND rating IS NULL) AS bad
  FROM cells GROUP BY line_id),
usual AS (SELECT len(cells) FROM lines GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)
SELECT title, len(cells)::INTEGER AS width, coalesce(ratings, 0)::INTEGER AS ratings,
       coalesce(bad, 0)::INTEGER AS bad_cells, len(cells) <> (FROM usual) AS odd_width,
       count(*) OVER (PARTITION BY title) > 1 AS repeated_title
FROM lines LEFT JOIN counts USING (line_id)
"""

UNPIVOTED_RATINGS = f"WITH {_CELLS} SELECT line_id, user_id, title, rating FROM cells"

RATED_CELLS = f"WITH {_CELLS} SELECT title, user_id, rating FROM rated"

MERGED_LINES = f"""
WITH {_CELLS},
titles AS (SELECT title, count(*) AS merged_lines FROM lines GROUP BY title),
latest AS (SELECT title, user_id, arg_max(rating, line_id) AS rating FROM rated GROUP BY ALL),
tails AS (
  SELECT title, string_agg(',' || coalesce(rating::VARCHAR, ''), '' ORDER BY user_id) AS tail
  FROM (SELECT title, unnest(range(1, (SELECT max(len(cells)) + 1 FROM lines))) AS user_id
        FROM titles)
  LEFT JOIN latest USING (title, user_id) GROUP BY title)
SELECT title, merged_lines, title || coalesce(tail, '') AS line
FROM titles LEFT JOIN tails USING (title)
"""

USER_RATING_PROFILES = f"""
WITH {_CELLS}
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating, avg(line_mean) AS peer_mean,
       count(*) FILTER (rating = line_max) AS times_top
FROM (SELECT *, avg(rating) OVER w AS line_mean, max(rating) OVER w AS line_max
      FROM rated WINDOW w AS (PARTITION BY line_id))
GROUP BY user_id
"""

TOP_SIMILAR_USERS = f"""
WITH {_CELLS}
SELECT a.user_id,
       row_number() OVER (PARTITION BY a.user_id ORDER BY count(*) DESC, b.user_id)::INT AS place,
       b.user_id AS other_user, count(*) AS similarity
FROM rated a JOIN rated b USING (line_id, rating)
WHERE a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id QUALIFY place <= 10
"""
