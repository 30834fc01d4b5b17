"""Streaming queries that incrementally maintain the tables of a ``TableFolder``.

Each takes a streaming DataFrame from any source and returns the running query. The query processes
all available data and stops or, given a trigger ``interval`` such as ``"1 minute"``, keeps running.
Restarting it on the same folder resumes from its checkpoint. There are no watermarks, because late
data must never be dropped: the final tables are the same regardless of batching, arrival order,
duplicate delivery or restarts.
"""
