SELECT source_file, count(*) FILTER (is_header) AS headers,
       count(*) FILTER (NOT sound AND NOT is_header) AS malformed,
       count(*) FILTER (sound) AS payments,
       payments - count(DISTINCT [transaction_date, unused_1, amount, card, customer, city, account,
                                  unused_7, latitude, longitude, description]) FILTER (sound)
           AS repeated,
       count(*) FILTER (sound AND regexp_full_match(coalesce(customer, ''), '[\x00-\x20]*'))
           AS without_customer,
       count(*) FILTER (sound AND regexp_full_match(coalesce(city, ''), '[\x00-\x20]*'))
           AS without_city
FROM (SELECT *, len(faults) = 0 AS sound FROM export_rows)
GROUP BY source_file
