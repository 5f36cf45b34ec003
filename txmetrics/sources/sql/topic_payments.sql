-- The valid topic records, normalised, each with the five-second batch in which it arrived.
WITH cleaned AS (
    SELECT partition_id, record_offset, arrived_at, message,
           time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start,
           ts, amount_value AS amount, account_value AS account,
           latitude_value AS latitude, longitude_value AS longitude, 'N/A' AS country,
           upper(replace(regexp_replace(COLUMNS('^(customer|description|card|city)$'),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS '\1'
    FROM topic_rows
    WHERE reason IS NULL
)
SELECT cleaned.*, coalesce(category, 'NNN') AS category, try_cast(amount AS DECIMAL(30, 6)) AS money
FROM cleaned
LEFT JOIN standard_rules USING (description)
