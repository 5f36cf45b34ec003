SELECT DISTINCT customer, ts, amount
FROM export_payments
WHERE ts >= TIMESTAMP '2009-01-01' AND ts < TIMESTAMP '2009-01-30'
