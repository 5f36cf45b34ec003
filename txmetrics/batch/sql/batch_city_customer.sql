SELECT city, customer, count(*) AS transactions
FROM export_payments
GROUP BY ALL
