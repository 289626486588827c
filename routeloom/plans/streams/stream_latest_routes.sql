SELECT * EXCLUDE (deliveries) FROM {{latest_routes}}
