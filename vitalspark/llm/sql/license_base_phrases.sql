-- The places of the base phrases in each document: the first columns of jobs.license_report. For DuckDB.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, i: {
        'start': i - 1,
        'label': CASE
            WHEN word = 'cc' AND words[i + 1] = 'by' THEN 'cc-by'
            WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl'
            WHEN word = 'all' AND words[i + 1] = 'rights' AND words[i + 2] = 'reserved' THEN 'reserved'
        END
    }), lambda place: place.label IS NOT NULL) AS found
    FROM texts
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word, found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN found])), ','), '') AS base_labels
FROM places
