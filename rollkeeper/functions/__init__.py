"""Column expressions for status rules, tie-breaking, flag and id normalization, time arithmetic and strings."""
