SELECT lookup_mode, include_masked, user_id FROM phone_requests WHERE dt = '2026-03-28'
