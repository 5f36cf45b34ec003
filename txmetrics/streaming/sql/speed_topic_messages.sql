WITH per_batch AS (
    SELECT batch_start,
           count(DISTINCT city) AS topicoTransaccionesCiudad,
           count(DISTINCT customer) FILTER (amount > 500) AS topicoClientesSupQuini,
           count(DISTINCT (city, customer)) AS topicoClienteCiudad,
           count(*) FILTER (category = 'OCIO') AS topicoTransaccionesOcio,
           count(DISTINCT customer)
               FILTER (ts > TIMESTAMP '2009-01-01' AND ts < TIMESTAMP '2009-01-30')
               AS topicoTransaccionesUltimoMes,
           count(DISTINCT customer) AS topicoMejoresClientes,
           count(DISTINCT (city, card)) AS topicoTarjetasCiudad
    FROM topic_payments
    GROUP BY batch_start
)
SELECT batch_start, topic, messages
FROM (UNPIVOT per_batch ON COLUMNS('^topico') INTO NAME topic VALUE messages)
WHERE messages > 0
