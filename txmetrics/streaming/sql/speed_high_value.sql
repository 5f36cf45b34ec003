SELECT batch_start, customer, count(*) AS payments
FROM topic_payments
WHERE amount > 500
GROUP BY ALL
