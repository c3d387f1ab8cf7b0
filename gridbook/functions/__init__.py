"""Column expressions: type conversion, routing by file name, lists and geometry."""
