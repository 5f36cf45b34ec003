-- Each ledger transaction once, normalised, whatever its amount.
WITH flat AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (geo), geo.latitude, geo.longitude, geo.city
    FROM card_ledger
), cleaned AS (
    SELECT transaction_id, make_timestamp(epoch_us(ts)) AS ts, amount, account, latitude, longitude,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
                    AND (latitude <> 0 OR longitude <> 0), false) AS usable,
           upper(replace(regexp_replace(COLUMNS('^(customer|description|card|city)$'),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS '\1'
    FROM flat
)
SELECT cleaned.*, coalesce(category, 'NNN') AS category, try_cast(amount AS DECIMAL(30, 6)) AS money
FROM cleaned
LEFT JOIN standard_rules USING (description)
