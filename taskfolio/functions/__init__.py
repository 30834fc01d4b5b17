"""Column expressions shared by all plans. All run in the JVM, without Python UDFs."""
