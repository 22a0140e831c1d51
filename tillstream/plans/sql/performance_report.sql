SELECT * EXCLUDE (recent_events) FROM {{health}}
