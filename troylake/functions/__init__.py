"""Column expression helpers. All of them run in the JVM, without Python UDFs."""
