SELECT city, customer, round(sum(money), 2)::DOUBLE AS total,
       (row_number() OVER (PARTITION BY city ORDER BY total DESC, customer))::INTEGER AS spend_rank
FROM ledger_payments
WHERE city <> '' AND customer <> ''
GROUP BY city, customer
QUALIFY spend_rank <= 10
