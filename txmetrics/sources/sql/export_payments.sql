-- The valid export rows, normalised. `money` is the amount as an exact decimal.
WITH filled AS (
    SELECT * EXCLUDE (customer, description, card, city),
           coalesce(nullif(COLUMNS('^(customer|description|card|city)$'), ''), 'NULL') AS '\1'
    FROM export_rows
    WHERE len(faults) = 0
), cleaned AS (
    SELECT source_file, ts, amount_value AS amount, account_value AS account,
           latitude_value AS latitude, longitude_value AS longitude, 'N/A' AS country,
           upper(replace(regexp_replace(COLUMNS('^(customer|description|card|city)$'),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS '\1'
    FROM filled
)
SELECT cleaned.*, coalesce(category, 'NNN') AS category, try_cast(amount AS DECIMAL(30, 6)) AS money
FROM cleaned
LEFT JOIN standard_rules USING (description)
