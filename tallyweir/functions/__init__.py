"""Column expressions for text, money, dates, paths and CSV. All of them run in the JVM."""
