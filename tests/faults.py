"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from hirelens.sources import files


@contextmanager
def stopped_at_commit(table: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) a commit to the folder table ``table``; expect the block to raise."""
    original_write_text = files.write_text

    def write_text_with_fault(spark, path: str, text: str) -> None:
        is_table_commit = f"/{table}/_versions/" in path
        if after or not is_table_commit:
            original_write_text(spark, path, text)
        if is_table_commit:
            raise OSError("stopped by the test")

    with mock.patch.object(files, "write_text", write_text_with_fault), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
