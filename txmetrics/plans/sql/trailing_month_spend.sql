SELECT DISTINCT customer, ts::DATE AS tx_day,
       round(sum(money) OVER (PARTITION BY customer, ts::DATE), 2)::DOUBLE AS day_total,
       count(*) OVER recent AS trailing_transactions,
       round(sum(money) OVER recent, 2)::DOUBLE AS trailing_total
FROM ledger_payments
WHERE customer <> ''
WINDOW recent AS (PARTITION BY customer ORDER BY ts::DATE RANGE INTERVAL 29 DAY PRECEDING)
