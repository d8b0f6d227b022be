"""Column expressions (JVM side, inside whole-stage codegen) shared by operators."""
