"""Column expressions for messages, prices and time. All of them run inside the JVM."""
