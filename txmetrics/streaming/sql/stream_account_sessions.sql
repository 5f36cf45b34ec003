WITH paused AS (
    SELECT account, ts, money,
           ts > lag(ts) OVER (PARTITION BY account ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM topic_payments
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account ORDER BY ts) AS trip
    FROM paused
)
SELECT account, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transactions,
       round(sum(money), 2)::DOUBLE AS total
FROM numbered
GROUP BY account, trip
