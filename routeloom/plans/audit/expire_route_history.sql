SELECT
    id,
    rev,
    revtype,
    if(EXISTS (
        FROM routes_aud AS later
        JOIN revinfo USING (rev)
        WHERE later.id = own.id AND later.rev > own.rev
            AND epoch_ms(revtstmp) <= TIMESTAMP '2025-02-10'
    ), 'archive', 'history') AS placed_in
FROM routes_aud AS own
