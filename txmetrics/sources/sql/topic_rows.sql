-- Every topic record with its typed values and, if it is invalid, the reason.
WITH fields AS (
    SELECT partition_id, record_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, message,
           string_split(message, ',') AS parts, parts[1] AS transaction_date, parts[3] AS amount,
           parts[4] AS card, parts[5] AS customer, parts[6] AS city, parts[7] AS account,
           parts[9] AS latitude, parts[10] AS longitude, parts[11] AS description
    FROM topic_records
), trimmed AS (
    SELECT *,
           regexp_replace(COLUMNS('^(transaction_date|amount|account|latitude|longitude)$'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS 't_\1'
    FROM fields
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
       CASE WHEN message IS NULL OR regexp_full_match(message, '[\x00-\x20]*') THEN 'empty'
            WHEN len(parts) < 11 THEN 'short'
            WHEN ts IS NULL THEN 'transaction_date'
            WHEN amount_value IS NULL THEN 'amount'
            WHEN account_value IS NULL THEN 'account'
            WHEN latitude_value IS NULL THEN 'latitude'
            WHEN longitude_value IS NULL THEN 'longitude'
       END AS reason
FROM typed
