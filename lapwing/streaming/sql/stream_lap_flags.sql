SELECT session_key, driver_number, lap_number, under_safety_car, under_vsc FROM {gold_lap_times}
