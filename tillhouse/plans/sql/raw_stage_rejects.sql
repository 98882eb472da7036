SELECT * EXCLUDE (utc_time, is_first_delivery, rejected) FROM checked_records WHERE is_first_delivery AND rejected
