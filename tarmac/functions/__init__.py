"""Column expressions shared by batch and streaming jobs. All are independent of the session time zone."""
