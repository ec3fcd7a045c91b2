WITH RECURSIVE
document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed_words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM document_words),
document_shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed_words
    QUALIFY place <= greatest(total - 4, 1)),
set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN document_shingles USING (doc_id)
    GROUP BY ALL),
set_overlaps AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM document_shingles one JOIN document_shingles other USING (shingle)
    GROUP BY ALL),
document_links AS (
    SELECT a, b
    FROM set_overlaps JOIN set_sizes one ON one.doc_id = a JOIN set_sizes other ON other.doc_id = b
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)),
reachable_documents(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable_documents JOIN document_links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM set_sizes JOIN reachable_documents USING (doc_id)
GROUP BY ALL
