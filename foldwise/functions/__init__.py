"""Column expressions, all evaluated natively in the JVM."""
