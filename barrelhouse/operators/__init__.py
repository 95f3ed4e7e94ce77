"""Relational building blocks shared by the jobs: keys, joins, quality checks, statistics."""
