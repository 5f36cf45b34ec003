SELECT customer, account
FROM export_payments
