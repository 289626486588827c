-- Each row of the copy with the list of the rules that it breaks on its own.
SELECT *, list_filter([
    if(id IS NULL, ['not_null', 'id'], NULL),
    if(stops IS NULL, ['not_null', 'stops'], NULL),
    if(created_at IS NULL, ['not_null', 'created_at'], NULL),
    if(updated_at IS NULL, ['not_null', 'updated_at'], NULL),
    if(version IS NULL, ['not_null', 'version'], NULL),
    if(length(id) > 32, ['too_long', 'id'], NULL),
    if(length(airline) > 255, ['too_long', 'airline'], NULL),
    if(length(source_airport) > 255, ['too_long', 'source_airport'], NULL),
    if(length(destination_airport) > 255, ['too_long', 'destination_airport'], NULL),
    if(length(code_share) > 255, ['too_long', 'code_share'], NULL),
    if(length(equipment) > 255, ['too_long', 'equipment'], NULL),
    if(length(created_by) > 64, ['too_long', 'created_by'], NULL),
    if(length(updated_by) > 64, ['too_long', 'updated_by'], NULL)
], lambda breach: breach IS NOT NULL) AS breaches
FROM routes_replica
