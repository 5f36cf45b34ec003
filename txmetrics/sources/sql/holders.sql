-- The account register with normalised names.
SELECT account, make_timestamp(epoch_us(opened_at)) AS opened_at,
       upper(replace(regexp_replace(customer, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS'))
           AS customer
FROM account_holders
