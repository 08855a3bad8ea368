SELECT doc_id, array_to_string(stems, ' ') AS clean_text, coalesce(len(stems), 0)::INT AS n_words
FROM (
    SELECT doc_id, [
        CASE WHEN length(word) >= 6 AND word LIKE '%ing' THEN left(word, -3)
             WHEN length(word) >= 5 AND right(word, 2) IN ('ed', 'es', 'ly') THEN left(word, -2)
             WHEN length(word) >= 4 AND word LIKE '%s' THEN left(word, -1)
             ELSE word END
        FOR word IN words
        IF word NOT IN ('a', 'an', 'and', 'are', 'as', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'or', 'that',
                        'the', 'this', 'to', 'with')
    ] AS stems
    FROM {{document_words}}
)
