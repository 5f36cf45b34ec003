WITH usual AS (
    SELECT customer, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM ledger_payments
    WHERE customer <> '' AND amount > 0
    GROUP BY customer
    HAVING count(*) >= 10
)
SELECT transaction_id, customer, amount, usual_amount
FROM ledger_payments
JOIN usual USING (customer)
WHERE amount > 8 * usual_amount
