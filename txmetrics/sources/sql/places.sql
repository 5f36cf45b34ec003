-- The list of cities with normalised names.
SELECT place_id, latitude, longitude,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
                AND (latitude <> 0 OR longitude <> 0), false) AS usable,
       upper(replace(regexp_replace(COLUMNS('^(city|country)$'),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS '\1'
FROM city_places
