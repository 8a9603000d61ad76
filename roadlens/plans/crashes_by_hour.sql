-- Crashes and injury crashes per crash hour read as an integer, numeric order, NULL last.
SELECT CAST(CASE WHEN regexp_full_match(trim(crash_hour), '[+-]?[0-9]+') THEN TRY_CAST(trim(crash_hour) AS INTEGER) END AS INTEGER) AS crash_hour,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS BIGINT) AS injury_crashes
FROM crash_history
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
