"""DuckDB equivalents of the corpus queries that can be expressed in SQL, comparing words and vectors directly."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""
