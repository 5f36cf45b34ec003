WITH cleaned AS (
    SELECT rule_id,
           upper(replace(regexp_replace(COLUMNS('^(description|category)$'),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS '\1'
    FROM category_rules
), winners AS (
    SELECT * FROM cleaned WHERE description <> '' AND category <> ''
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY rule_id) = 1
)
SELECT transaction_id, description, coalesce(winners.category, 'NNN') AS category, rule_id
FROM ledger_transactions
LEFT JOIN winners USING (description)
