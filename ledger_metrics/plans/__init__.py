"""Runnable jobs: each reads its inputs from a directory, applies operators and returns a DataFrame.

Jobs that write tables take a `target` directory. If it is omitted, they write to a new directory
under `spark.checkpoint.dir`, which is useful for trial runs.
"""
