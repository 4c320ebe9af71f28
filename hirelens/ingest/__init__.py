"""Posting ingestion and maintenance: collector requests and feed, validation, archiving and history.

As in :mod:`hirelens.jobs`, a job run without a ``target`` writes to scratch space.
"""
