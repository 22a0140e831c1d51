SELECT action_id, event_id FROM {{identified_actions}}
