"""Column expressions. All are built-in Spark functions; none depends on the session time zone."""
