-- DuckDB counts edits in bytes. The rules are ASCII, so one byte can stand for any other letter.
WITH missed AS (
    SELECT description, regexp_replace(description, '[^\x00-\x7f]', '?', 'g') AS letters,
           count(*) AS transactions
    FROM export_payments WHERE category = 'NNN' GROUP BY ALL
)
SELECT missed.description, standard.description AS nearest_rule,
       levenshtein(letters, standard.description)::INTEGER AS edits,
       category AS suggested_category, transactions
FROM missed
JOIN standard_rules AS standard ON levenshtein(letters, standard.description) <= 2
QUALIFY row_number() OVER (PARTITION BY missed.description ORDER BY edits, nearest_rule) = 1
