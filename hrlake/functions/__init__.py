"""Column expressions for text: stripping, splitting, keyword casing, termination."""
