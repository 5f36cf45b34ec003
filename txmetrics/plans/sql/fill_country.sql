WITH candidates AS (
    SELECT transaction_id, paid.city, place_id, place.country,
           CASE WHEN paid.usable AND place.usable THEN 2 * 6371 * asin(least(1, sqrt(
               sin(radians(place.latitude - paid.latitude) / 2) ** 2
               + cos(radians(paid.latitude)) * cos(radians(place.latitude))
                 * sin(radians(place.longitude - paid.longitude) / 2) ** 2)))
           END AS distance_km
    FROM ledger_transactions AS paid
    LEFT JOIN (SELECT * FROM places WHERE city <> '' AND country <> '') AS place USING (city)
)
SELECT transaction_id, city, place_id, coalesce(country, 'N/A') AS country
FROM candidates
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY distance_km NULLS LAST, place_id) = 1
