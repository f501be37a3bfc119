"""Column expressions for calendar months, loan calculations, code mappings and lenient text parsing."""
