"""Column expressions for time, text and pay formulas. All run in the JVM, with no Python UDFs."""
