-- Every place where the words of one of four license names stand in a row.
WITH worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), labelled AS (
    SELECT row_no, unnest(range(len(words))) AS place, unnest([CASE
        WHEN words[n] = 'gnu' AND words[n + 1] = 'general' AND words[n + 2] = 'public'
            AND words[n + 3] = 'license' THEN 'gpl'
        WHEN words[n] = 'apache' AND words[n + 1] = 'license' THEN 'apache'
        WHEN words[n] = 'cc' AND words[n + 1] = 'by' THEN 'cc-by'
        WHEN words[n] = 'mit' AND words[n + 1] = 'license' THEN 'mit'
    END FOR n IN range(1, len(words) + 1)]) AS label
    FROM worded
), found AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM labelled WHERE label IS NOT NULL GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN found USING (row_no)
