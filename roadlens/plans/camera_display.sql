-- Display form of each street's camera counts: '-' for an absent count, 0 kept.
SELECT street, coalesce(CAST(redlight_year AS VARCHAR), '-') AS redlight_year, coalesce(CAST(redlight_months AS VARCHAR), '-') AS redlight_months, coalesce(CAST(speed_year AS VARCHAR), '-') AS speed_year, coalesce(CAST(speed_months AS VARCHAR), '-') AS speed_months
FROM (
WITH c AS (
  SELECT row_key, substr("column", 7) AS field, arg_max(value, cell_seq) AS value
  FROM report_cells WHERE report = 'camera_totals' GROUP BY ALL
), p AS (
  SELECT row_key, decode(max(value) FILTER (WHERE field = 'redlight_year')) AS ry, decode(max(value) FILTER (WHERE field = 'redlight_months')) AS rm, decode(max(value) FILTER (WHERE field = 'speed_year')) AS sy, decode(max(value) FILTER (WHERE field = 'speed_months')) AS sm
  FROM c GROUP BY 1
)
SELECT row_key AS street,
  CASE WHEN regexp_full_match(trim(ry), '[+-]?[0-9]+') THEN TRY_CAST(trim(ry) AS BIGINT) END AS redlight_year,
  CASE WHEN regexp_full_match(trim(rm), '[+-]?[0-9]+') THEN TRY_CAST(trim(rm) AS BIGINT) END AS redlight_months,
  CASE WHEN regexp_full_match(trim(sy), '[+-]?[0-9]+') THEN TRY_CAST(trim(sy) AS BIGINT) END AS speed_year,
  CASE WHEN regexp_full_match(trim(sm), '[+-]?[0-9]+') THEN TRY_CAST(trim(sm) AS BIGINT) END AS speed_months
FROM p
) AS cr
