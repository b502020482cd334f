WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
places AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS three,
        CASE WHEN three = 'under the mit' AND lead(word, 3) OVER w = 'license' THEN 'mit'
             WHEN three = 'apache license version' AND lead(word, 3) OVER w = '2' THEN 'apache-2'
             WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
