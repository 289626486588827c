-- The strict JSON object with which each text in "payloads" starts; texts without one have no row.
WITH shortest_valid_prefix AS (
    SELECT msg_value, list_filter(
        list_transform(range(1, len(pieces)), lambda n: array_to_string(pieces[:n], '}') || '}'),
        lambda prefix: json_valid(prefix)
    )[1] AS object
    FROM (SELECT msg_value, string_split(msg_value, '}') AS pieces FROM payloads)
    WHERE regexp_matches(msg_value, '^[ \t\r\n]*\{')
)
SELECT *
FROM shortest_valid_prefix
-- DuckDB also reads trailing commas, NaN and Infinity, which are not JSON.
WHERE NOT regexp_matches(
    regexp_replace(object, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
)
