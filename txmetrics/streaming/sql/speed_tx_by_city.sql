SELECT batch_start, city, count(*) AS transactions
FROM topic_payments
GROUP BY ALL
