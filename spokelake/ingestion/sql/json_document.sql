-- The enclosing query's `body` as JSON; null if it is malformed or an object repeats a key.
SELECT document
FROM (SELECT CASE WHEN json_valid(body) THEN body::JSON END AS document)
WHERE NOT EXISTS (SELECT 1 FROM json_tree(document) GROUP BY parent, key HAVING count(*) > 1)
