SELECT payload_id, entry_no, extra,
       extra ->> 'uid' AS uid,
       (extra ->> 'payment_terminal')::BOOLEAN AS payment_terminal,
       nullif((extra -> 'renting')::VARCHAR, 'null') AS renting_json,
       nullif((extra -> 'slots')::VARCHAR, 'null') AS slots_json,
       len([kind FOR kind IN json_type(extra, '$.*') IF kind = 'NULL']) AS null_keys
FROM ${station_entries}
WHERE reject_reason IS NULL
