SELECT id, created_at, updated_at, created_by, updated_by, version FROM {{persist_routes}}
