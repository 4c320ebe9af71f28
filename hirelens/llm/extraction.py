"""Main text extraction by diffing each page against its neighbours in URL order.

Pages with adjacent paths on the same host usually share a template. A page's lines are aligned with each neighbour's by
longest common subsequence (LCS), and the shared lines are removed. This works without any markup. Where markup is
available, it is used to remove boilerplate that varies between pages, such as adverts and comments, and to preserve
sentences that two articles happen to share.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.llm.arrays import split_batches_by_bytes
from hirelens.llm.corpus import prepare_documents
from hirelens.llm.markup import parse_page
from hirelens.llm.ordering import with_lag_and_lead

# Captures a URL's host and path. Scheme, user, port, query and fragment are irrelevant to the template.
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^?#]*)"

LINE_TYPE = pa.struct(
    [("text", pa.string()), ("passage", pa.int64()), ("is_declared", pa.bool_())]
)
PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "headline": pa.string(),
        "lines": pa.list_(LINE_TYPE),
    }
)


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with text blocks separated by blank lines.

    ``pages`` must have ``page_id``, ``url`` and ``html``. Each page is compared with the previous and next page on its
    host, ordered by path and then id. Neighbours with the same article are skipped. A page with no usable neighbour or
    no host is filtered by markup alone. If ``trust_markup`` is false, only the comparison removes visible text.

    Null, empty or textless ``html`` yields an empty text; other invalid rows are handled as in
    :func:`~hirelens.llm.corpus.prepare_documents`. Hosts are range-partitioned by path, so they can be of any size.
    """
    pages = prepare_documents(
        pages, F.col("url").cast("string"), key="page_id", content="html"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            rows = [
                (row["page_id"], row["url"], *parse_page(row["html"], trust_markup))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(PARSED_PAGE_SCHEMA))
            )

    outline = F.struct(
        _url_host().alias("host"),
        F.when(F.col("headline") != "", F.xxhash64("headline")).alias("headline"),
        F.transform("lines", lambda line: F.xxhash64(line["text"])).alias("keys"),
    )
    parsed = pages.mapInArrow(parse_batches, from_arrow_schema(PARSED_PAGE_SCHEMA))
    parsed = parsed.select(
        "page_id", "url", "lines", _page_sort_key(), outline.alias("outline")
    )
    with_neighbours = with_lag_and_lead(
        parsed, "address", F.col("outline"), pages.select(_page_sort_key())
    ).drop("address")
    return with_neighbours.mapInArrow(
        _remove_templates, "page_id bigint, url string, text string"
    )


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, using linear space (Hirschberg, 1975)."""
    common_keys = set(left) & set(right)
    indices = [idx for idx, key in enumerate(left) if key in common_keys]
    left, right = [left[idx] for idx in indices], [
        key for key in right if key in common_keys
    ]
    if len(left) <= 1 or left == right:
        return indices

    mid = len(left) // 2
    lengths = (
        _compute_lcs_lengths(left[:mid], right)
        + _compute_lcs_lengths(left[: mid - 1 : -1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    prefix_lcs = find_lcs_indices(left[:mid], right[:split])
    suffix_lcs = find_lcs_indices(left[mid:], right[split:])
    return [indices[idx] for idx in prefix_lcs] + [
        indices[mid + idx] for idx in suffix_lcs
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    right_keys = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for key in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_keys == key))
        )
    return lengths


def _url_host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, 1))


def _page_sort_key() -> Column:
    """Build a unique key that sorts pages by host, path and id."""
    parts = (
        _url_host(),
        F.regexp_extract("url", URL_PATTERN, 2),
        F.lpad(F.hex("page_id"), 16, "0"),
    )
    return F.concat_ws("\0", *parts).cast("binary").alias("address")


def _remove_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array(
            (_extract_page_text(page.as_py()) for page in batch.to_struct_array()),
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _extract_page_text(page: dict) -> str:
    lines, outline = page["lines"], page["outline"]
    longest_idx = max(
        range(len(lines)), key=lambda idx: len(lines[idx]["text"]), default=None
    )
    template_indices = set()
    for neighbour in (page["before"], page["after"]):
        if neighbour and neighbour["host"] == outline["host"] != "":
            shared_indices = set(find_lcs_indices(outline["keys"], neighbour["keys"]))
            has_same_headline = (
                outline["headline"] is not None
                and neighbour["headline"] == outline["headline"]
            )
            if len(shared_indices) < len(lines) and not (
                has_same_headline and longest_idx in shared_indices
            ):
                template_indices |= shared_indices

    content_passages = {
        line["passage"] for idx, line in enumerate(lines) if idx not in template_indices
    } - {None}
    return "\n\n".join(
        line["text"]
        for idx, line in enumerate(lines)
        if idx not in template_indices
        or line["is_declared"]
        or line["passage"] in content_passages
    )
