SELECT * EXCLUDE (failure_reason, landed_at) FROM {judged_resend} WHERE failure_reason = ''
