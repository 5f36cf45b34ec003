WITH numbered AS (
    SELECT account, description, money, date_trunc('month', ts)::DATE AS tx_month,
           12 * year(ts) + month(ts)
               - dense_rank() OVER (PARTITION BY account, description ORDER BY tx_month) AS run
    FROM ledger_payments
    WHERE amount > 0 AND category IN ('SEGUROS', 'ARRENDAMIENTO')
)
SELECT account, description, min(tx_month) AS first_month, max(tx_month) AS last_month,
       count(DISTINCT tx_month)::INTEGER AS months, count(*) AS payments,
       round(sum(money), 2)::DOUBLE AS total
FROM numbered
GROUP BY account, description, run
HAVING count(DISTINCT tx_month) >= 3
