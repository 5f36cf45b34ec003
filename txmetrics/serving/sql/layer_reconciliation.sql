WITH batch AS (
    SELECT ts, account, amount, money, row_number() OVER (PARTITION BY ts, account, amount) AS nth
    FROM export_payments
), speed AS (
    SELECT ts, account, amount, money, row_number() OVER (PARTITION BY ts, account, amount) AS nth
    FROM topic_payments
)
SELECT ts::DATE AS tx_day, count(batch.nth + speed.nth) AS matched,
       count(*) FILTER (speed.nth IS NULL) AS batch_only,
       count(*) FILTER (batch.nth IS NULL) AS speed_only,
       round(sum(coalesce(batch.money, 0) - coalesce(speed.money, 0)), 2)::DOUBLE AS amount_gap
FROM batch
FULL JOIN speed USING (ts, account, amount, nth)
GROUP BY 1
