SELECT routes_aud.* EXCLUDE (rev, revtype) REPLACE (
    coalesce(stops, 0) AS stops, versions.version AS version
)
FROM routes_aud
JOIN {{route_versions}} AS versions USING (id, rev)
QUALIFY rev = max(rev) OVER (PARTITION BY id) AND routes_aud.revtype IS DISTINCT FROM 2
