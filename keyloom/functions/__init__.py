"""Column expressions for words, delimited fields, hosts, JSON fields, segments, UTC times and exact sums."""
