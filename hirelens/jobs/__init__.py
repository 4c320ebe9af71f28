"""Jobs that write and maintain the marts.

A job reads from ``source`` and writes to ``target``; each is a folder or a :class:`hirelens.sources.Database`.
Without a ``target`` it is a dry run: it writes to scratch space, starting from a copy of the source's marts if
it needs their history. Errors are never caught, so a failed read or write fails the job.
"""
