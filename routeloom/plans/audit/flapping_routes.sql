WITH states AS (SELECT *, (code_share, stops, equipment) AS state FROM routes_aud),
marked AS (
    SELECT
        id,
        rev,
        row_number() OVER by_rev AS place,
        place > 2
            AND state IS DISTINCT FROM lag(state) OVER by_rev
            AND state IS NOT DISTINCT FROM lag(state, 2) OVER by_rev
            AND count(*) FILTER (revtype = 2) OVER (by_rev ROWS 2 PRECEDING) = 0 AS is_revert
    FROM states
    WINDOW by_rev AS (PARTITION BY id ORDER BY rev)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, is_revert ORDER BY rev) AS run FROM marked
)
SELECT
    id,
    count(*) AS history_rows,
    count(*) FILTER (is_revert) AS reverts,
    max(run_length) FILTER (is_revert) AS longest_run,
    max(rev) FILTER (is_revert) AS last_revert_rev
FROM (SELECT *, count(*) OVER (PARTITION BY id, is_revert, run) AS run_length FROM runs)
GROUP BY id
HAVING reverts > 0
