SELECT transaction_id, lag(transaction_id) OVER same AS previous_id, account, amount,
       (epoch_us(ts) - epoch_us(lag(ts) OVER same)) // 1000000 AS gap_seconds
FROM ledger_payments
WHERE amount > 0
WINDOW same AS (PARTITION BY account, amount, description ORDER BY ts, transaction_id)
QUALIFY ts <= lag(ts) OVER same + INTERVAL 5 MINUTE
