"""Query plan utilities: size estimation, physical plan inspection and lineage truncation."""
