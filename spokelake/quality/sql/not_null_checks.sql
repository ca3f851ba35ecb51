SELECT column_name, failures, failures = 0 AS passed
FROM (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (name, slots, extra))) FROM ${stage_readings}
) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
