"""Column expressions for parsing dirty values. All of them run in the JVM."""
