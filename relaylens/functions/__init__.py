"""Column expressions composed of Spark's built-in functions, evaluated entirely in the JVM."""
