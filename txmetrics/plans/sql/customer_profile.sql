SELECT customer, count(*) AS transactions, count(*) FILTER (amount > 500) AS high_value,
       round(sum(money), 2)::DOUBLE AS total,
       round(sum(if(category = 'OCIO', money, 0)), 2)::DOUBLE AS leisure_total,
       round(sum(if(ts >= TIMESTAMP '2009-01-01' AND ts < TIMESTAMP '2009-01-30',
                    money, 0)), 2)::DOUBLE AS period_total,
       count(DISTINCT account) AS accounts, count(DISTINCT nullif(city, '')) AS cities,
       first(city ORDER BY visits DESC, city) FILTER (city <> '') AS main_city,
       max(ts) AS last_paid_at
FROM (SELECT *, count(*) OVER (PARTITION BY customer, city) AS visits FROM ledger_payments)
WHERE customer <> ''
GROUP BY customer
