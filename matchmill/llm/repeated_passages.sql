-- Each document without the words in a run of 13 that also starts in a document with a smaller id.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT text_number, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run), false) AS repeats FROM runs
), covered AS (
    SELECT text_number, word, place,
        bool_or(repeats) OVER (PARTITION BY text_number ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (text_number)
GROUP BY text_number, doc_id
