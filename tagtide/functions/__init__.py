"""Column expressions over the fields of a post."""
