-- Each row of "log" with its parsed route fields, and the reason if it is not accepted.
WITH payloads AS (SELECT DISTINCT msg_value FROM log)
SELECT
    log.*,
    parsed.* EXCLUDE (msg_value, fault),
    CASE
        WHEN regexp_full_match(coalesce(log.msg_value, ''), {{blank_pattern}}) THEN 'blank'
        WHEN parsed.msg_value IS NULL THEN 'malformed_json'
        WHEN fault IS NOT NULL THEN fault
        WHEN greatest(
            length(airline), length(replace(source_airport, 'ß', 'SS')),
            length(replace(destination_airport, 'ß', 'SS')), length(code_share), length(equipment)
        ) > 255 THEN 'too_long'
    END AS reason
FROM log
LEFT JOIN {{parsed_payloads}} AS parsed ON parsed.msg_value = log.msg_value
