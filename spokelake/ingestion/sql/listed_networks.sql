-- Each network that a user's list names.
SELECT DISTINCT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS network_id
FROM (SELECT unnest(string_split(network_ids, ',')) AS piece FROM network_lists)
WHERE network_id <> ''
