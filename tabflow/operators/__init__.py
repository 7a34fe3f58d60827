"""Distributed operators that jobs compose: numbering, ranking, joins, windows, cubes."""
