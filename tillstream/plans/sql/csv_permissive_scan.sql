SELECT * EXCLUDE (modified_at, fault) FROM {{records}}
