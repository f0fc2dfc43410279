"""Column expressions that use only built-in Spark functions, so execution stays in the JVM."""
