"""Analyses beyond the two marts, organized by subject: ``coverage``, ``pay``, ``demand`` and ``skills``.

Each report has a DataFrame transformation and a ``(spark, source)`` entry point that reads and validates the inputs.
Unless stated otherwise, a report counts posting rows as stored, including duplicates, and counts each row once for
every profession that its title matches.
"""
