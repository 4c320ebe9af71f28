"""Reports on how well the profession list and the marts cover the postings."""
