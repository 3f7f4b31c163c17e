"""Column expressions for URLs, text, timestamps and JSON. All run inside the JVM."""
