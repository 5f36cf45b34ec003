"""Independent DuckDB reference queries for the corpus results that can be expressed in SQL."""

URL_VERDICTS_SQL = r"""
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
               ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
               ('block', 'net', '/fr/')
    ), located AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC
    ) = 1"""

TEXT_COUNTS_SQL = r"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(whole, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
    ), windows AS (
        SELECT *, lead(word) OVER reading AS second, lead(word, 2) OVER reading AS third
        FROM placed
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place
        FROM windows
        WHERE third IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + ahead) AS repeats
        FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM repeated)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts
    LEFT JOIN covered USING (doc_id)"""
