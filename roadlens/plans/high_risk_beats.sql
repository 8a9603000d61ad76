-- The 20 police beats with the most injury crashes (ties: more crashes, then beat code).
WITH c AS (
  SELECT beat_of_occurrence AS beat, count(*) AS crashes,
         count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS injury_crashes
  FROM crash_history WHERE beat_of_occurrence IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY injury_crashes DESC, crashes DESC, beat COLLATE "C" ASC) AS INTEGER) AS rank,
       beat, CAST(crashes AS BIGINT) AS crashes, CAST(injury_crashes AS BIGINT) AS injury_crashes,
       injury_crashes / crashes AS injury_rate
FROM c
ORDER BY rank
LIMIT 20
