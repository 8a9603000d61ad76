-- Recent-crash cells folded into one row per (street, crash id).
WITH c AS (
  SELECT street, row_key, substr("column", 7) AS field, arg_max(value, cell_seq) AS value
  FROM report_cells WHERE report = 'recent_crashes' GROUP BY ALL
)
SELECT street, substr(row_key, length(street) + 1) AS crash_record_id,
       decode(max(value) FILTER (WHERE field = 'crash_date')) AS crash_date, decode(max(value) FILTER (WHERE field = 'address')) AS address, decode(max(value) FILTER (WHERE field = 'first_crash_type')) AS first_crash_type,
       decode(max(value) FILTER (WHERE field = 'crash_type')) AS crash_type, decode(max(value) FILTER (WHERE field = 'prim_cause')) AS prim_cause, decode(max(value) FILTER (WHERE field = 'damage')) AS damage
FROM c GROUP BY street, row_key
