-- Every street's crashes in (2024-12-20 12:00:00 - 1 month, 2024-12-20 12:00:00]; identical rows once.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                 THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS ts
  FROM crash_history
)
SELECT DISTINCT crash_record_id, strftime(ts, '%m/%d/%Y %H:%M:%S') AS crash_date, street_name AS street,
       concat_ws(' ', street_no, street_direction, street_name) AS address,
       first_crash_type, crash_type, prim_contributory_cause AS prim_cause, damage
FROM t
WHERE ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 MONTH AND ts <= TIMESTAMP '2024-12-20 12:00:00'
