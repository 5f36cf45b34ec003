SELECT batch_start, city, card, round(sum(money), 2)::DOUBLE AS total
FROM topic_payments
GROUP BY ALL
