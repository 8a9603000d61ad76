-- History rows that cannot be modelled: the speed limit gives no bucket.
SELECT CAST(count(*) AS BIGINT) AS excluded_rows
FROM crash_history
WHERE floor(TRY_CAST(trim(posted_speed_limit) AS DOUBLE) / 10) IS NULL
