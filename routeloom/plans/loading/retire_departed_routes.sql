WITH trails AS (
    SELECT id, count(*) OVER (PARTITION BY id) AS earlier_rows, revtype, revtstmp
    FROM routes_aud
    LEFT JOIN revinfo USING (rev)
    QUALIFY rev = max(rev) OVER (PARTITION BY id)
),
tombstones AS (
    SELECT msg_key AS id, count(DISTINCT feed_seq) AS earlier_tombstones
    FROM route_feed
    WHERE msg_value IS NULL
    GROUP BY msg_key
),
judged AS (SELECT *, (departure_time < '2025-02-15') IS TRUE AS retired FROM routes)
SELECT
    id,
    if(retired, 'archive', 'routes') AS placed_in,
    departure_time,
    version,
    coalesce(earlier_rows, 0) + CAST(retired AS INTEGER) AS history_rows,
    CAST(if(retired, 2, revtype) AS SMALLINT) AS last_revtype,
    if(retired, epoch_ms(TIMESTAMP '2025-03-01'), revtstmp) AS last_revtstmp,
    coalesce(earlier_tombstones, 0) + CAST(retired AS INTEGER) AS tombstones
FROM judged
LEFT JOIN trails USING (id)
LEFT JOIN tombstones USING (id)
