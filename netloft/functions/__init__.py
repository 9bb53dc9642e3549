"""Column expressions. They take and return Columns and run inside the JVM."""
