-- Crashes, injury crashes and injury rate per speed bucket: floor(limit / 10), NULL when unreadable.
SELECT CAST(floor(TRY_CAST(trim(posted_speed_limit) AS DOUBLE) / 10) AS BIGINT) AS posted_speed_limit_int,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) AS BIGINT) AS injury_crashes,
       count(*) FILTER (WHERE coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false)) / count(*) AS injury_rate
FROM crash_history
GROUP BY 1
