SELECT action_id, strftime(make_timestamp(epoch_us(occurred_at)), '%Y-%m-%d %H:%M:%S')
    AS event_timestamp
FROM user_actions
