SELECT * EXCLUDE (failure_reason) FROM {judged_shipments} WHERE failure_reason = ''
