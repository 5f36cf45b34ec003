SELECT customer, round(sum(money), 2)::DOUBLE AS total,
       row_number() OVER (ORDER BY total DESC, customer) AS spend_rank
FROM export_payments
GROUP BY customer
