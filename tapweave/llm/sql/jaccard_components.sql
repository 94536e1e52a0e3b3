-- Groups of documents that share 80% of their five-word shingles, from all overlapping pairs.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[first:first + 4], ' ')
                          FOR first IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings one JOIN postings other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, links.partner FROM reachable JOIN links ON links.doc_id = reachable.reached
)
SELECT doc_id,
       len(shingles) AS n_shingles,
       component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links,
       doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
