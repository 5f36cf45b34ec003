WITH unplaced AS (
    SELECT transaction_id, latitude, longitude
    FROM ledger_transactions WHERE usable AND coalesce(city, '') = ''
), nearest AS (
    SELECT transaction_id, place_id, city,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(place.latitude - paid.latitude) / 2) ** 2
               + cos(radians(paid.latitude)) * cos(radians(place.latitude))
                 * sin(radians(place.longitude - paid.longitude) / 2) ** 2))) AS distance_km
    FROM unplaced AS paid
    JOIN places AS place ON place.latitude BETWEEN paid.latitude - 0.5 AND paid.latitude + 0.5
    WHERE usable AND city <> '' AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY distance_km, place_id) = 1
)
SELECT transaction_id, place_id, city, distance_km
FROM unplaced
LEFT JOIN nearest USING (transaction_id)
