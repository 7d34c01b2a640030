SELECT * FROM {daily_closes}
