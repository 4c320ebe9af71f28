"""Tests that operators return the same results after losing shuffle outputs, as happens on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from hirelens.llm.language_model import score_documents, train_language_model
from hirelens.llm.near_duplicates import similarity_join
from hirelens.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text

OPERATORS = {
    "language_model": lambda df: score_documents(
        df, train_language_model(df), max_broadcast_bytes=0
    ),
    "similarity_join": lambda df: similarity_join(df).link_counts(),
    "repeats": lambda df: remove_duplicate_substrings(df).select("doc_id", "kept"),
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Drop each new shuffle's map outputs once, as soon as it completes. Yield the IDs of the recomputed shuffles."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    stop_event = Event()
    lost_ids = set()
    recomputed_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in sorted(
                get_shuffle_ids() - existing_ids - recomputed_ids, reverse=True
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isEmpty() or status.get().findMissingPartitions().nonEmpty():
                    continue
                if shuffle_id in lost_ids:
                    recomputed_ids.add(shuffle_id)
                else:
                    status.get().removeOutputsOnExecutor(spark_env.executorId())
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield recomputed_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("either_exchange", ["relayed"], indirect=True)
@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_loss(spark, either_exchange, name):
    documents_df = make_documents_df(
        spark, [(k, generate_text(k % 25, 300) + " more" * (k % 3)) for k in range(60)]
    )
    expected = OPERATORS[name](documents_df).toArrow()
    with losing_shuffles(spark) as recomputed_ids:
        actual = OPERATORS[name](documents_df).toArrow()
    assert recomputed_ids
    assert_same_rows(actual, expected)
