"""DuckDB reference SQL for the rating changelog queries."""

_RATINGS = """
ratings AS (
  SELECT * FROM (SELECT DISTINCT * FROM rating_log
                 QUALIFY seq = max(seq) OVER (PARTITION BY title, user_id))
  WHERE rating IS NOT NULL),
sizes AS (SELECT title, count(*) AS size FROM ratings GROUP BY title),
scores AS (
  SELECT a.title, b.title AS other_title, count(*) AS similarity
  FROM ratings a JOIN ratings b USING (user_id, rating) WHERE a.title <> b.title GROUP BY ALL),
neighbours AS (
  SELECT title,
         row_number() OVER (PARTITION BY title ORDER BY similarity DESC, other_title)::INT AS place,
         other_title, similarity
  FROM scores QUALIFY place <= 10),
links AS (
  SELECT s.title, other_title, similarity / (a.size + b.size - similarity) AS jaccard
  FROM scores s JOIN sizes a ON a.title = s.title JOIN sizes b ON b.title = other_title
  WHERE 3 * similarity >= a.size + b.size)"""

TITLE_RATING_STATS = f"""
WITH {_RATINGS}
SELECT title, count(*) AS ratings, avg(rating) AS mean_rating,
       list(rating ORDER BY rating)[(count(*) + 1) // 2] AS median_rating,
       max(rating) AS max_rating, count(*) FILTER (rating = best) AS top_raters
FROM (SELECT *, max(rating) OVER (PARTITION BY title) AS best FROM ratings)
GROUP BY title
"""

CURRENT_TOP_RATERS = f"""
WITH {_RATINGS}
SELECT title, user_id, rating AS max_rating
FROM ratings QUALIFY rating = max(rating) OVER (PARTITION BY title)
"""

SPARSE_PAIR_SIMILARITY = f"""
WITH {_RATINGS}
SELECT title AS title_a, other_title AS title_b, similarity FROM scores WHERE title < other_title
"""

TOP_SIMILAR_TITLES = f"WITH {_RATINGS} SELECT * FROM neighbours"

RECOMMENDED_TITLES = f"""
WITH {_RATINGS},
favourites AS (SELECT * FROM ratings QUALIFY rating = max(rating) OVER (PARTITION BY user_id)),
candidates AS (
  SELECT user_id, other_title AS title, sum(similarity)::BIGINT AS score
  FROM favourites JOIN neighbours USING (title) GROUP BY user_id, other_title)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, title)::INT AS place,
       title, score
FROM candidates ANTI JOIN ratings USING (user_id, title) QUALIFY place <= 5
"""

OVERLAPPING_TITLES = f"""
WITH {_RATINGS}
SELECT title AS title_a, other_title AS title_b, jaccard FROM links WHERE title < other_title
"""

SIMILAR_TITLE_CLUSTERS = f"""
WITH RECURSIVE {_RATINGS},
reach(title, origin) AS (
  SELECT title, title FROM sizes
  UNION SELECT other_title, origin FROM reach JOIN links USING (title) WHERE origin < other_title)
SELECT title, min(origin) AS cluster_title, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY title
"""
