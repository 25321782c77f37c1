"""Column expressions for dirty open data. All of them run inside the JVM."""
