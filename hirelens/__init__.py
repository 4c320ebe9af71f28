"""PySpark jobs that compute job-market statistics from collected job postings."""

__version__ = "0.1.0"
