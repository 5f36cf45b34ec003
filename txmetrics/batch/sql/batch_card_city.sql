SELECT city, card, round(sum(money), 2)::DOUBLE AS total
FROM export_payments
GROUP BY ALL
