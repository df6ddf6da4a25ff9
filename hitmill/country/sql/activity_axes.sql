SELECT day, hour FROM day_hours
