SELECT * FROM dim_security
