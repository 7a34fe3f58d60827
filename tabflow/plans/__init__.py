"""Batch jobs.  Each module holds pure DataFrame transforms, ``run_*`` functions that
read the input tables from a folder and apply them, and DuckDB SQL stating the
expected result wherever it can be stated exactly."""
