SELECT batch_start, city, customer, count(*) AS transactions
FROM topic_payments
GROUP BY ALL
