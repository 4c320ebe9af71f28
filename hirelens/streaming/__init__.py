"""Structured Streaming jobs that update tables as Parquet files arrive in a folder.

Each ``start_*`` function takes streaming DataFrames, a ``target`` folder and a trigger, and returns the running query.
The target holds both the output and the checkpoint, so restarting with the same target resumes the query without
losing or duplicating rows.

Each ``stream_*`` job runs such a query over the tables in ``source`` and returns its output. It processes the files
that are new to ``target`` and stops, or keeps polling at the ``every`` interval. Without a ``target`` it performs a
dry run, replaying the stored tables into scratch storage in several micro-batches.

No stream sets a watermark: postings can arrive weeks late, and all of them must be counted.
"""
