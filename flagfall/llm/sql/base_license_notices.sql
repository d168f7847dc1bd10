-- Where the three base notices stand among the words of every document.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
starts AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest([
        CASE
            WHEN words[i + 1 : i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i + 1 : i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i + 1 : i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END
        FOR i IN range(len(words))
    ]) AS licence
    FROM texts
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
FROM texts LEFT JOIN (FROM starts WHERE licence IS NOT NULL) USING (doc_id)
GROUP BY doc_id
