SELECT source_file, line_no, faults[1] AS reason,
       CASE faults[1] WHEN 'transaction_date' THEN transaction_date WHEN 'amount' THEN amount
                      WHEN 'account' THEN account WHEN 'latitude' THEN latitude ELSE longitude
       END AS raw_value,
       len(faults)::INTEGER AS bad_fields
FROM export_rows
WHERE len(faults) > 0 AND NOT is_header
