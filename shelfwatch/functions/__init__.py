"""Column expressions for dates, text and price arithmetic. All of them run inside the JVM."""
