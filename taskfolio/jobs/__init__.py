"""Batch jobs that write tables.

Each job atomically commits one version of a ``TableFolder``. Jobs that apply a feed track the
processed records in the same commit, which makes them idempotent.
"""
