SELECT batch_start, customer, count(*) AS transactions,
       list(struct_pack(partition_id, record_offset, ts, amount, description, card, account, city)
            ORDER BY partition_id, record_offset) AS payments
FROM topic_payments
WHERE ts > TIMESTAMP '2009-01-01' AND ts < TIMESTAMP '2009-01-30'
GROUP BY ALL
