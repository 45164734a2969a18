"""Column expressions: cleaning rules, keys, time helpers and named metrics."""
