SELECT * EXCLUDE (failure_reason, landed_at) FROM {judged_inventory} WHERE failure_reason = ''
