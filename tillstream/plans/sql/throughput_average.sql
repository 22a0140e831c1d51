SELECT total_events, avg_events_per_minute AS events_per_minute FROM {{health}}
