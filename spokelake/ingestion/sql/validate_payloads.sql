SELECT payload_id, network_id, reject_reason IS NULL AS accepted, reject_reason
FROM ${checked_payloads}
