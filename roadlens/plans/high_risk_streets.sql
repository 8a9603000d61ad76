-- The 20 streets with the most injury crashes (ties: more crashes, then street name).
WITH c AS (
  SELECT street_name AS street, count(*) AS crashes,
         count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS injury_crashes
  FROM crash_history WHERE street_name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY injury_crashes DESC, crashes DESC, street COLLATE "C" ASC) AS INTEGER) AS rank,
       street, CAST(crashes AS BIGINT) AS crashes, CAST(injury_crashes AS BIGINT) AS injury_crashes
FROM c
ORDER BY rank
LIMIT 20
