WITH dated AS (
    SELECT customer, money, date_trunc('month', ts)::DATE AS tx_month,
           min(tx_month) OVER (PARTITION BY customer) AS cohort
    FROM ledger_payments
    WHERE customer <> ''
), sizes AS (
    SELECT cohort, count(DISTINCT customer) AS members FROM dated GROUP BY cohort
)
SELECT cohort, tx_month, count(DISTINCT customer) AS customers,
       round(sum(money), 2)::DOUBLE AS total, customers / members AS retention
FROM dated
JOIN sizes USING (cohort)
GROUP BY cohort, tx_month, members
