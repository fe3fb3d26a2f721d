"""Column expressions shared by the operators; all of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""
