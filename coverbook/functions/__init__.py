"""Column expressions for insurance numbers, codes, names, months and hash buckets."""
