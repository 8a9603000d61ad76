-- Crashes per million vehicle-miles on each road segment from 2015 to 2024.
WITH c AS (
  SELECT crash_record_id, lower(trim(regexp_replace(street_name, '\s+', ' ', 'g'))) AS street,
         CASE WHEN regexp_full_match(trim(street_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(street_no) AS INTEGER) END AS no,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS t
  FROM crash_history
), v AS (
  SELECT segment_id, avg(vehicles) AS daily_vehicles
  FROM (SELECT DISTINCT count_id, segment_id, count_date, vehicles FROM vehicle_counts)
  WHERE vehicles >= 0 AND count_date >= DATE '2015-01-01' AND count_date < DATE '2025-01-01' GROUP BY 1
), s AS (
  SELECT s.segment_id, s.street, v.daily_vehicles, v.daily_vehicles * s.length_mi * 3653 / 1000000 AS million_vehicle_miles,
         (SELECT count(DISTINCT crash_record_id) FROM c WHERE t >= TIMESTAMP '2015-01-01' AND t < TIMESTAMP '2025-01-01'
          AND c.street = lower(trim(regexp_replace(s.street, '\s+', ' ', 'g'))) AND c.no BETWEEN a.first_no AND a.last_no) AS crashes
  FROM road_segments s LEFT JOIN segment_addresses a USING (segment_id) LEFT JOIN v USING (segment_id)
)
SELECT segment_id, street, coalesce(crashes, 0) AS crashes, daily_vehicles, million_vehicle_miles,
       CASE WHEN million_vehicle_miles > 0 THEN crashes / million_vehicle_miles END AS crash_rate
FROM s
