SELECT DISTINCT message, ts, account, amount
FROM topic_payments
