WITH marked AS (
    SELECT *, revtype = 0 OR lag(revtype) OVER (PARTITION BY id ORDER BY rev) = 2 AS restarts
    FROM routes_aud
),
lives AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY id ORDER BY rev) AS life FROM marked
)
SELECT
    id, rev, revtype,
    if(revtype = 2, NULL, row_number() OVER (PARTITION BY id, life ORDER BY rev) - 1) AS version
FROM lives
