"""Column expressions that run in the JVM, return null on invalid input and do not depend on the session time zone."""
