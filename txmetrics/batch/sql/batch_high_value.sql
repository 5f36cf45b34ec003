SELECT count(*) AS payments, customer
FROM export_payments
WHERE amount > 500
GROUP BY customer, amount
