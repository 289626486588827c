WITH records AS (SELECT *, (code_share, stops, equipment) AS state FROM {{log_records}}),
kept AS (FROM records QUALIFY seq = max(seq) OVER (PARTITION BY id)),
newest AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, seq DESC) = 1
)
SELECT
    id,
    kept.seq AS kept_seq,
    newest.seq AS newest_seq,
    (epoch_us(newest.sent_at) - epoch_us(kept.sent_at)) // 1000 AS behind_ms,
    kept.state IS DISTINCT FROM newest.state AS values_differ
FROM kept
JOIN newest USING (id)
WHERE kept.sent_at < newest.sent_at
