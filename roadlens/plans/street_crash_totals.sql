-- Per street: crashes in the last 1, 3 and 12 months and injury crashes in the year, as of 2024-12-20 12:00:00.
WITH t AS (
  SELECT street_name,
         CASE WHEN regexp_full_match(crash_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS ts,
         coalesce(TRY_CAST(trim(injuries_total) AS DOUBLE) >= 1, false) AS injured
  FROM crash_history
)
SELECT street_name AS street,
       CAST(count(*) FILTER (WHERE ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 MONTH) AS BIGINT) AS crashes_month,
       CAST(count(*) FILTER (WHERE ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 3 MONTH) AS BIGINT) AS crashes_quarter,
       CAST(count(*) FILTER (WHERE ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 YEAR) AS BIGINT) AS crashes_year,
       CAST(count(*) FILTER (WHERE ts > TIMESTAMP '2024-12-20 12:00:00' - INTERVAL 1 YEAR AND injured) AS BIGINT) AS injury_crashes_year
FROM t
WHERE street_name IS NOT NULL AND ts <= TIMESTAMP '2024-12-20 12:00:00'
GROUP BY 1
