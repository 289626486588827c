SELECT
    CAST(epoch_ms(revtstmp) AS DATE) AS revision_date,
    username,
    count(DISTINCT rev) AS revisions,
    count(*) FILTER (revtype = 0) AS inserts,
    count(*) FILTER (revtype = 1) AS updates,
    count(*) FILTER (revtype = 2) AS deletes,
    count(DISTINCT id) AS routes_touched,
    coalesce(max(revision_size), 0) AS largest_revision
FROM revinfo
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY rev) AS revision_size FROM routes_aud) USING (rev)
GROUP BY ALL
