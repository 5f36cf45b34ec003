-- Every export row with its typed values and the names of its malformed fields.
WITH trimmed AS (
    SELECT *,
           regexp_replace(COLUMNS('^(transaction_date|amount|account|latitude|longitude)$'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS 't_\1'
    FROM card_export
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_transaction_date,
                                       '\d\d?/\d\d?/(\d\d){1,2} ([01]?\d|2[0-3]):[0-5]\d')
                THEN try_strptime(regexp_replace(t_transaction_date, '/(\d\d) ', '/20\1 '),
                                  '%m/%d/%Y %H:%M')
           END AS ts,
           CASE WHEN regexp_full_match(t_account, '[+-]?\d+') THEN try_cast(t_account AS BIGINT)
           END AS account_value,
           CASE WHEN regexp_full_match(COLUMNS('^t_(amount|latitude|longitude)$'),
                                       '[0-9eE.+-]*[0-9.]')
                 AND isfinite(try_cast(COLUMNS('^t_(amount|latitude|longitude)$') AS DOUBLE))
                THEN try_cast(COLUMNS('^t_(amount|latitude|longitude)$') AS DOUBLE)
           END AS '\1_value'
    FROM trimmed
)
SELECT *,
       concat_ws(',', transaction_date, unused_1, amount, card, customer, city, account, unused_7,
                 latitude, longitude, description)
           = 'transaction_date,unused_1,amount,card,customer,city,account,unused_7,'
             || 'latitude,longitude,description' AS is_header,
       list_filter([if(ts IS NULL, 'transaction_date', NULL),
                    if(amount_value IS NULL, 'amount', NULL),
                    if(account_value IS NULL, 'account', NULL),
                    if(latitude_value IS NULL, 'latitude', NULL),
                    if(longitude_value IS NULL, 'longitude', NULL)],
                   lambda name: name IS NOT NULL) AS faults
FROM typed
