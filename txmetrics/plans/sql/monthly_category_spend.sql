WITH months AS (
    SELECT date_trunc('month', ts)::DATE AS tx_month, city, category, count(*) AS transactions,
           round(sum(money), 2)::DOUBLE AS total
    FROM ledger_payments
    GROUP BY ALL
)
SELECT months.*, earlier.total AS previous_total
FROM months
LEFT JOIN months AS earlier
       ON earlier.tx_month + INTERVAL 1 MONTH = months.tx_month
      AND earlier.city IS NOT DISTINCT FROM months.city AND earlier.category = months.category
