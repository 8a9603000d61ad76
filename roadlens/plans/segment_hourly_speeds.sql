-- Readings and mean speed above 0 per segment and clock hour (copies of a reading once, null speeds ignored).
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM segment_readings)
SELECT segment_id, date_trunc('hour', observed_at) AS hour_start, CAST(count(*) AS BIGINT) AS readings,
       avg(speed) FILTER (WHERE speed > 0) AS mean_speed
FROM r WHERE speed IS NOT NULL GROUP BY 1, 2
