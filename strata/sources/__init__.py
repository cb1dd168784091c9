"""Monthly source files and the layered table store."""
