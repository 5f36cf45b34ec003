SELECT description, category, count(*) AS transactions, count(DISTINCT customer) AS customers,
       round(sum(money), 2)::DOUBLE AS total
FROM export_payments
GROUP BY ALL
