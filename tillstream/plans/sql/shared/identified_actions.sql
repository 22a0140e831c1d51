-- The shop's actions, each once, with the user id, time text and id of its event.
SELECT *, md5(user_id || '_' || product_id || '_' || event_timestamp)::UUID::VARCHAR AS event_id
FROM (
    SELECT DISTINCT ON (action_id) *,
        printf('USER_%06d', user_no) AS user_id,
        strftime(make_timestamp(epoch_us(occurred_at)), '%Y-%m-%d %H:%M:%S') AS event_timestamp
    FROM user_actions
)
