SELECT product_id, action_id, user_no, event_type, price,
    make_timestamp(epoch_us(occurred_at)) AS occurred_at, product_name, product_category
FROM user_actions
LEFT JOIN product_catalog USING (product_id)
