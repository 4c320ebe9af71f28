"""Test that clustering scales by adding partitions while keeping their size bounded."""

from unittest import mock

from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from hirelens.models import segments
from tests.samples import posting


def test_trains_on_all_postings_with_bounded_partition_size(
    spark, source_of, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_CACHED_BYTES_PER_TASK", 25_000, raising=False)
    rows = [
        posting(
            vacancy_id, skills=[f"craft {vacancy_id % 4}", f"tool {vacancy_id % 4}"]
        )
        for vacancy_id in range(2000)
    ]

    with mock.patch.object(
        KMeans, "fit", autospec=True, side_effect=KMeans.fit
    ) as fit_spy:
        assignments = segments.posting_segments(
            spark, source_of(vacancies=rows)
        ).collect()

    partition_sizes = [
        size
        for _, size in fit_spy.call_args.args[1]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == len(assignments) == 2000
    assert max(partition_sizes) <= 150
    assert {row.segment_size for row in assignments} == {500}
    assert len({(row.vacancy_id % 4, row.segment) for row in assignments}) == 4
