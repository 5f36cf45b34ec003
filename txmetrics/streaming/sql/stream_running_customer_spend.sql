SELECT customer, count(*) AS transactions, count(*) FILTER (amount > 500) AS high_value,
       round(sum(money), 2)::DOUBLE AS total, max(ts) AS last_paid_at,
       last(city ORDER BY ts, partition_id, record_offset) AS last_city
FROM topic_payments
GROUP BY ALL
