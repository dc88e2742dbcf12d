"""Column expressions that require no shuffle or I/O."""
