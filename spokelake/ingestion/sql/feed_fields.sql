-- The fields of each kind of feed record, in the order they are checked.
SELECT record, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS spec,
       regexp_extract(spec, '^\w+') AS field,
       regexp_extract(spec, '\w+$') AS type,
       NOT contains(spec, '?') AS required,
       CASE field WHEN 'payment_terminal' THEN 'payment-terminal'
                  WHEN 'station_id' THEN 'id' ELSE field END AS preferred_key
FROM (VALUES
    ('payload', ['network object']),
    ('catalog', ['networks list']),
    ('summary', ['id text', 'name text', 'href text', 'company text_or_texts', 'location object',
                 'gbfs_href? text', 'ebikes? bool']),
    ('location', ['city text', 'country text', 'latitude float', 'longitude float']),
    ('network', ['stations list', 'vehicles? list']),
    ('station', ['id text', 'name text', 'latitude float', 'longitude float', 'timestamp text',
                 'free_bikes int', 'empty_slots? int', 'extra? object']),
    ('extra', ['uid? text', 'renting? int_or_text', 'returning? int_or_text',
               'last_updated? int_or_text', 'has_ebikes? bool', 'ebikes? int_or_text',
               'payment? texts', 'payment_terminal? bool', 'slots? int_or_text',
               'rental_uris? object']),
    ('vehicle', ['id text', 'latitude float', 'longitude float', 'timestamp text',
                 'extra? object', 'kind? text']),
    ('flat', ['station_id text', 'name text', 'latitude float', 'longitude float',
              'free_bikes int', 'empty_slots int', 'slots? int', 'timestamp text',
              'ingestion_timestamp time', 'city text', 'extra? object'])
) AS records(record, fields)
