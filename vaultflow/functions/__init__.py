"""Column expressions used across the library; all run inside Spark's JVM."""
