SELECT user_id FROM missing_phone_ids WHERE lookup_mode = 'daily' AND NOT include_masked
