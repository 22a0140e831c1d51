SELECT recent_events AS events, recent_events_per_minute AS events_per_minute FROM {{health}}
