-- The typed fields of the enclosing query's JSON `network`.
SELECT network ->> 'name' AS name,
       network ->> 'href' AS href,
       if(json_type(network, '$.company') = 'ARRAY',
          network ->> '$.company[*]', [network ->> 'company']) AS company,
       network ->> '$.location.city' AS city,
       network ->> '$.location.country' AS country,
       try_cast(network ->> '$.location.latitude' AS DOUBLE) AS latitude,
       try_cast(network ->> '$.location.longitude' AS DOUBLE) AS longitude,
       network ->> 'gbfs_href' AS gbfs_href,
       (network ->> 'ebikes') IN ('true', '1', '1.0') AS ebikes
