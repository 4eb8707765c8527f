"""Column expressions that perform no shuffles or I/O."""
