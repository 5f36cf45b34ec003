SELECT city, count(*) AS transactions, count(*) FILTER (amount > 500) AS high_value,
       count(*) FILTER (category = 'OCIO') AS leisure,
       count(DISTINCT nullif(customer, '')) AS customers, round(sum(money), 2)::DOUBLE AS total,
       first(card ORDER BY card_total DESC, card) FILTER (card <> '') AS top_card,
       (max(card_total) FILTER (card <> ''))::DOUBLE AS top_card_total
FROM (SELECT *, round(sum(money) OVER (PARTITION BY city, card), 2) AS card_total
      FROM ledger_payments)
GROUP BY city
