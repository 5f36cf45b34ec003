WITH files AS (
    SELECT source_file, count(*) FILTER (NOT is_header) AS data_rows,
           min(line_no) FILTER (len(faults) > 0 AND NOT is_header) AS first_bad_line,
           coalesce(round(sum(amount_value::DECIMAL(30, 6)), 2), 0)::DOUBLE AS total
    FROM export_rows
    GROUP BY source_file
)
SELECT source_file, first_bad_line IS NULL AS accepted, data_rows, first_bad_line,
       if(accepted, data_rows, 0) AS written_rows, if(accepted, total, 0) AS written_amount
FROM files
