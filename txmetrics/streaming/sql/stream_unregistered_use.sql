SELECT partition_id, record_offset, account, customer, amount,
       if(account IN (SELECT account FROM holders), 'not_holder', 'unknown_account') AS reason
FROM topic_payments AS paid
WHERE NOT EXISTS (
    SELECT 1 FROM holders
    WHERE account = paid.account AND customer = paid.customer AND customer <> ''
)
