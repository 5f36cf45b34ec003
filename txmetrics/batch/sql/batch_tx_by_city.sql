SELECT city, count(*) AS transactions
FROM export_payments
GROUP BY ALL
