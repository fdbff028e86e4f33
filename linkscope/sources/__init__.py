"""Readers and writers: tables, delimited text, JSON request lines, packed
adjacency lists, account logs and versioned keyed tables."""
