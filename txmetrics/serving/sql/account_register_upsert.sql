WITH listed AS (
    SELECT account, customer, min(opened_at) AS opened_at
    FROM holders WHERE customer <> '' GROUP BY ALL
), seen AS (
    SELECT account, customer, count(*) AS transactions, max(ts) AS last_paid_at
    FROM ledger_transactions WHERE customer <> '' GROUP BY ALL
)
SELECT account, customer,
       CASE WHEN listed.account IS NULL THEN 'new' WHEN seen.account IS NULL THEN 'dormant'
            ELSE 'active'
       END AS status,
       opened_at, coalesce(transactions, 0) AS transactions, last_paid_at
FROM listed
FULL JOIN seen USING (account, customer)
