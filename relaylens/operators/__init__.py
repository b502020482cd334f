"""Reusable DataFrame transformations that Spark lacks or handles poorly for skewed keys."""
