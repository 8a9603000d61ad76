-- Crashes, injury crashes, injury rate and share of all rows per primary contributory cause.
SELECT prim_contributory_cause,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS BIGINT) AS injury_crashes,
       count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) / count(*) AS injury_rate,
       count(*) / (SELECT count(*) FROM crash_history) AS share
FROM crash_history
GROUP BY 1
