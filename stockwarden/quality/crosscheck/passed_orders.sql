SELECT * EXCLUDE (failure_reason) FROM {judged_orders} WHERE failure_reason = ''
