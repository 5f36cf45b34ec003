WITH windows AS (
    SELECT account, money,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT message, account, ts, money FROM topic_payments WHERE amount > 500)
)
SELECT account, window_start, count(*) AS payments, round(sum(money), 2)::DOUBLE AS total
FROM windows
GROUP BY ALL
HAVING count(*) >= 3
