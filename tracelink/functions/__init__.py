"""Column-level functions: the case JSON codec and time formats."""
