"""Column expressions for text, numbers, time and JSON. All of them run in the JVM."""
