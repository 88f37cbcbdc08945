"""Column expressions: everything here stays inside Spark's JVM code generation."""
