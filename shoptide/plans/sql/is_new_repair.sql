SELECT msg_offset, mid, ts, is_new_raw, is_new FROM log_records
