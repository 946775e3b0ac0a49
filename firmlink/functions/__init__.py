"""Column expressions for dates, names and JSON text. All of them run in the JVM."""
