"""Models trained on events and logs: propensity, preferences, segments, traffic, batch duration."""
