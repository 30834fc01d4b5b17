"""Table I/O for exports, feeds, table folders and scratch storage."""
