-- The bank's standard descriptions with their categories.
SELECT *
FROM (VALUES
    ('CAR INSURACE', 'SEGUROS'), ('HOME INSURANCE', 'SEGUROS'), ('LIFE INSURANCE', 'SEGUROS'),
    ('CINEMA', 'OCIO'), ('RESTAURANT', 'OCIO'), ('SHOPPING MALL', 'OCIO'), ('SPORTS', 'OCIO'),
    ('LEASING', 'ARRENDAMIENTO'), ('RENT', 'ARRENDAMIENTO')
) AS rules(description, category)
