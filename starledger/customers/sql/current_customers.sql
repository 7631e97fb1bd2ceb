SELECT * EXCLUDE (valid_to, is_current) FROM dim_customer WHERE is_current
