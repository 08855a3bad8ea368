-- Two of Unicode's lower-case rules are not in lower(): the dotted capital I, and sigma at the end of a word.
SELECT doc_id, [
    lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\pL)Σ$', '\1ς'))
    FOR word IN regexp_extract_all(text, '[\pL\pM\p{Nd}]+')
] AS words
FROM documents
