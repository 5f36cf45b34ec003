WITH totals AS (
    SELECT customer, round(sum(money), 2) AS spent
    FROM ledger_payments WHERE customer <> '' GROUP BY customer
)
SELECT customer, spent::DOUBLE AS total, row_number() OVER ranking AS spend_rank,
       (sum(spent) OVER ranking)::DOUBLE / (sum(spent) OVER ())::DOUBLE AS running_share
FROM totals
WHERE spent > 0
WINDOW ranking AS (ORDER BY spent DESC, customer)
