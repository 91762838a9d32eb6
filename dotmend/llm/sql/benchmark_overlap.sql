WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda i: list_aggregate(words[i + 1:i + width], 'string_agg', ' '))) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
