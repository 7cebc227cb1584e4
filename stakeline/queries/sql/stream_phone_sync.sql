WITH slice_requests AS (SELECT user_id FROM phone_requests WHERE lookup_mode = 'realtime' AND NOT include_masked)
SELECT * FROM $query(sync_missing_phones, nightly_phone_requests=slice_requests)
