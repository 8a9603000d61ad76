-- Every current-speed cell: byte length and the first four bytes as a signed big-endian int.
SELECT cell_seq, street, row_key, CAST(octet_length(value) AS INTEGER) AS byte_length,
       CASE WHEN octet_length(value) >= 4 THEN
         CAST(CASE WHEN CAST(('0x' || substr(hex(value), 1, 8)) AS BIGINT) >= 2147483648 THEN CAST(('0x' || substr(hex(value), 1, 8)) AS BIGINT) - 4294967296 ELSE CAST(('0x' || substr(hex(value), 1, 8)) AS BIGINT) END AS INTEGER)
       END AS speed_now
FROM report_cells WHERE "column" = 'stats:speed_now'
