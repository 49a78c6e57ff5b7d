"""Building, storing and auditing master records: the latest valid record per insurance number."""
