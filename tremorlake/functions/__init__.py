"""Column expressions built from native Spark functions. None depends on the session time zone."""
