SELECT word, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_documents
FROM (SELECT doc_id, unnest(words) AS word FROM {{document_words}})
GROUP BY word
