WITH postings AS (
    SELECT 'ledger' AS book, transaction_id, account, amount, ts FROM ledger_payments
    UNION ALL
    SELECT DISTINCT 'desk', transaction_id, account, amount, make_timestamp(epoch_us(ts))
    FROM desk_postings
    WHERE isfinite(amount)
), counted AS (
    SELECT *, row_number() OVER so_far AS place, sum(sign(amount)) OVER so_far AS surplus,
           count(*) FILTER (WHERE amount > 0) OVER so_far AS purchases
    FROM postings
    WHERE amount <> 0
    WINDOW so_far AS (
        PARTITION BY account, abs(amount) ORDER BY ts, amount < 0, transaction_id, book
    )
)
SELECT refund.transaction_id, refund.account, refund.amount,
       CASE WHEN purchase.place IS NOT NULL THEN 'matched'
            WHEN refund.purchases > 0 THEN 'after_refund'
            ELSE 'no_purchase' END AS status,
       purchase.transaction_id AS purchase_id,
       (epoch_us(refund.ts) - epoch_us(purchase.ts)) // 1000000 AS gap_seconds,
       refund.book, purchase.book AS purchase_book
FROM counted AS refund
LEFT JOIN counted AS purchase
  ON purchase.account = refund.account AND purchase.amount = -refund.amount
 AND purchase.surplus = refund.surplus + 1 AND purchase.place < refund.place
WHERE refund.amount < 0
QUALIFY row_number() OVER (
    PARTITION BY refund.book, refund.transaction_id ORDER BY purchase.place DESC
) = 1
