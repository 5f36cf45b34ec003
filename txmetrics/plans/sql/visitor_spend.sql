WITH named AS (
    SELECT customer, city, money, count(*) OVER (PARTITION BY customer, city) AS visits
    FROM ledger_payments
    WHERE customer <> '' AND city <> ''
), housed AS (
    SELECT *, first(city) OVER (PARTITION BY customer ORDER BY visits DESC, city) AS home_city
    FROM named
)
SELECT home_city, city, count(DISTINCT customer) AS customers, count(*) AS transactions,
       round(sum(money), 2)::DOUBLE AS total
FROM housed
WHERE city <> home_city
GROUP BY home_city, city
