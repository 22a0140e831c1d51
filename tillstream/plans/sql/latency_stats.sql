SELECT avg_latency_seconds, max_latency_seconds FROM {{health}}
