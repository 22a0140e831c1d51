SELECT action_id, printf('USER_%06d', user_no) AS user_id FROM user_actions
