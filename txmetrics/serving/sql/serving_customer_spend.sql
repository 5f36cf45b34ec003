WITH sides AS (
    SELECT customer, money AS batch, 0 AS speed
    FROM export_payments WHERE ts < TIMESTAMP '2009-01-30'
    UNION ALL
    SELECT customer, 0, money FROM topic_payments WHERE ts >= TIMESTAMP '2009-01-30'
)
SELECT if(customer = '', 'NULL', customer) AS customer, round(sum(batch), 2)::DOUBLE AS batch_total,
       round(sum(speed), 2)::DOUBLE AS speed_total, round(sum(batch + speed), 2)::DOUBLE AS total,
       count(*) AS transactions
FROM sides
GROUP BY 1
