WITH figures AS (
    SELECT customer, max(ts) AS last_paid_at, count(*) AS transactions,
           round(sum(money), 2)::DOUBLE AS total, count(*) OVER () AS everyone
    FROM ledger_payments
    WHERE customer <> ''
    GROUP BY customer
)
SELECT * EXCLUDE (everyone),
       (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // everyone)::INTEGER AS recency_tier,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // everyone)::INTEGER AS frequency_tier,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // everyone)::INTEGER AS spend_tier
FROM figures
