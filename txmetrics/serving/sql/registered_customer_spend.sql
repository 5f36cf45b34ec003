SELECT customer, count(*) AS transactions, count(*) FILTER (amount > 500) AS high_value,
       round(sum(money), 2)::DOUBLE AS total
FROM export_payments
WHERE customer IN (SELECT customer FROM holders WHERE customer <> '')
GROUP BY ALL
