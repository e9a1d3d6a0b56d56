"""Column expressions: date parsing, rules, keys, masks and rounded statistics."""
