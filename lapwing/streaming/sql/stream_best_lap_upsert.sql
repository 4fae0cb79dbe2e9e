SELECT * FROM {kept_laps}
