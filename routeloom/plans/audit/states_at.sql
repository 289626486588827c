-- The history row that is the state of each id in "asked" at its "instant", unless it is absent.
SELECT asked.side, routes_aud.*
FROM asked
JOIN routes_aud USING (id)
JOIN revinfo USING (rev)
WHERE epoch_ms(revtstmp) <= instant
QUALIFY rev = max(rev) OVER (PARTITION BY id, side) AND revtype IS DISTINCT FROM 2
