-- Groups of near copies from all pairs that share a shingle, in DuckDB SQL for small tables.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
