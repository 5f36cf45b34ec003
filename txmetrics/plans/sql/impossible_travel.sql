WITH steps AS (
    SELECT *, lag(struct_pack(transaction_id, ts, latitude, longitude))
                  OVER (PARTITION BY account ORDER BY ts, transaction_id) AS earlier
    FROM ledger_transactions
    WHERE usable
), measured AS (
    SELECT *, epoch_us(ts) - epoch_us(earlier.ts) AS micros,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - earlier.latitude) / 2) ** 2
               + cos(radians(earlier.latitude)) * cos(radians(latitude))
                 * sin(radians(longitude - earlier.longitude) / 2) ** 2))) AS distance_km
    FROM steps
    WHERE earlier IS NOT NULL
)
SELECT transaction_id, earlier.transaction_id AS previous_id, account, distance_km,
       micros // 1000000 AS gap_seconds
FROM measured
WHERE distance_km > 100 AND distance_km > 900 * (micros / 3.6e9)
