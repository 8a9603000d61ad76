-- Crashes at most 2 hours after and 1 mile from an earlier one, found by comparing all pairs close in time.
WITH c AS (
  SELECT DISTINCT crash_record_id,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS t,
         TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
  FROM crash_history
), k AS (
  SELECT * FROM c WHERE t IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), p AS (
  SELECT b.*, a.crash_record_id AS earlier_id, epoch(b.t) - epoch(a.t) AS after
  FROM k b JOIN k a ON a.t < b.t AND a.t >= b.t - INTERVAL 2 HOUR AND a.crash_record_id <> b.crash_record_id
  WHERE 2 * 3958.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 1
)
SELECT crash_record_id, t AS crash_time, count(DISTINCT earlier_id) AS earlier_crashes,
       arg_min(earlier_id, (after, earlier_id)) AS previous_crash_id, CAST(min(after) AS BIGINT) AS seconds_after
FROM p GROUP BY crash_record_id, t, lat, lon
