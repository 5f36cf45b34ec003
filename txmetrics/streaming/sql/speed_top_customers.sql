SELECT batch_start, round(sum(money), 2)::DOUBLE AS total, customer,
       row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, customer) AS spend_rank
FROM topic_payments
GROUP BY batch_start, customer
