SELECT batch_start, metric, city, customer, card, figure::DOUBLE AS figure
FROM (
    SELECT batch_start, 'tx_by_city' AS metric, city, count(*) AS figure
    FROM topic_payments GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'high_value' AS metric, customer, count(*) AS figure
    FROM topic_payments WHERE amount > 500 GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'city_customer' AS metric, city, customer, count(*) AS figure
    FROM topic_payments GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'leisure' AS metric, city, customer, card, amount AS figure
    FROM topic_payments WHERE category = 'OCIO'
    UNION ALL BY NAME
    SELECT batch_start, 'last_period' AS metric, customer, count(*) AS figure
    FROM topic_payments WHERE ts > TIMESTAMP '2009-01-01' AND ts < TIMESTAMP '2009-01-30'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'top_customers' AS metric, customer, round(sum(money), 2)::DOUBLE AS figure
    FROM topic_payments GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_start, 'card_city' AS metric, city, card, round(sum(money), 2)::DOUBLE AS figure
    FROM topic_payments GROUP BY ALL
)
