SELECT DISTINCT customer
FROM export_payments
