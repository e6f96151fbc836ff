"""Brute-force DuckDB reference queries for the corpus plan columns that do not depend on a trained model."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.format(_LOWER.format("text"))

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), rests AS (
    SELECT row_number() OVER () AS n, page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest
    FROM pages
), parts AS (
    SELECT n, page_id, {_LOWER.format("regexp_extract(rest, '^[^/?#]*')")} AS host,
           regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_LOWER_WORDS} AS words FROM documents
), numbered AS (
    SELECT n, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT n, string_agg(word, ' ') OVER next_five AS shingle
    FROM numbered WINDOW next_five AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(total - 4, 1)
), sets AS (
    SELECT n, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (n) GROUP BY ALL
), shared AS (
    SELECT x.n AS a, y.n AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sets x ON x.n = a JOIN sets y ON y.n = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reach(n, other) AS (
    SELECT n, n FROM sets UNION SELECT n, b FROM reach JOIN links ON a = other
)
SELECT x.doc_id, x.size AS n_shingles, min(y.doc_id) AS component_id, count(*) AS component_size
FROM reach JOIN sets x USING (n) JOIN sets y ON y.n = other
GROUP BY x.n, x.doc_id, x.size
"""

UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out, text
    FROM documents
), tokens AS (
    SELECT n, doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' end')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, train_tokens
"""

TEXT_MEASURES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body, {_WORDS.format("text")} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT n, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT n, place, string_agg(word, ' ') OVER next_five AS five
    FROM numbered WINDOW next_five AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= total - 4
), repeated AS (
    SELECT n, place FROM windows QUALIFY count(*) OVER (PARTITION BY n, five) > 1
), repeats AS (
    SELECT n, count(DISTINCT place + step) AS covered FROM repeated, range(5) steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (n)
"""
