"""Column expressions: JVM-side building blocks with no Python per row."""
