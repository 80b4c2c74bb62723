WITH item_words AS (
    SELECT row_number() OVER (ORDER BY item_id, text) AS item,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
           least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), item_shingles AS (
    SELECT DISTINCT item, array_to_string(words[start : start + width - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start
          FROM item_words WHERE len(words) > 0)
), document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
          FROM documents)
), document_runs AS (
    SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                    ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM document_words
), document_shingles AS (
    SELECT doc_id, unnest([array_to_string(run[1:n], ' ') FOR n IN [1, 2, 3, 4, 5]]) AS shingle
    FROM document_runs
), contained AS (
    SELECT doc_id, count(DISTINCT shingle) / size AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS size FROM item_shingles)
    JOIN document_shingles USING (shingle)
    GROUP BY doc_id, item, size
    HAVING 5 * count(DISTINCT shingle) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
