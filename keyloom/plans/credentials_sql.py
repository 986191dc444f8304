"""DuckDB reference SQL for the only credentials query that does not need bcrypt."""

HASH_AUDIT = r"""
SELECT account_id,
       CASE WHEN pw_hash IS NULL THEN 'missing'
            WHEN sound THEN 'valid' ELSE 'malformed' END AS status,
       CASE WHEN sound THEN try_cast(pw_hash[5:6] AS INTEGER) END AS cost,
       CASE WHEN sound THEN count(*) OVER (PARTITION BY sound, pw_hash[8:29]) - 1 END
         AS salt_shared_with,
       plaintext IS NOT NULL AS has_plaintext
FROM (SELECT *, regexp_full_match(pw_hash, '\$2a\$[0-9]{2}\$[./A-Za-z0-9]{53}')
                AND pw_hash[5:6] BETWEEN '04' AND '30' AS sound
      FROM credentials)
"""
