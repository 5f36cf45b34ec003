WITH dated AS (
    SELECT *, date_trunc('month', ts)::DATE AS tx_month FROM ledger_payments
)
SELECT transaction_id, account, tx_month,
       row_number() OVER (PARTITION BY account, tx_month ORDER BY ts, transaction_id)
           AS statement_line,
       ts, amount,
       round(sum(money) OVER (PARTITION BY account ORDER BY ts, transaction_id), 2)::DOUBLE
           AS balance,
       round(sum(money) OVER by_month - sum(money) OVER (PARTITION BY account, tx_month), 2)::DOUBLE
           AS opening_balance,
       round(sum(money) OVER by_month, 2)::DOUBLE AS closing_balance
FROM dated
WINDOW by_month AS (PARTITION BY account ORDER BY tx_month)
