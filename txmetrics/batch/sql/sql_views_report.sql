SELECT customer, count(DISTINCT account) AS accounts, count(*) AS transactions,
       count(DISTINCT city) AS cities, round(sum(money), 2)::DOUBLE AS total
FROM export_payments
GROUP BY ALL
