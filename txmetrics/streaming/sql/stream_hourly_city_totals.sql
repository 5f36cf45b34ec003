SELECT date_trunc('hour', ts) AS hour_start, city, count(*) AS transactions,
       round(sum(money), 2)::DOUBLE AS total
FROM topic_payments
WHERE arrived_at BETWEEN ts AND ts + INTERVAL 24 HOUR
GROUP BY ALL
