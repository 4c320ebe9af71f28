"""Multi-pattern substring search implemented as an equi-join.

Joining on ``contains(text, phrase)`` would test every phrase against every row. Instead, byte n-grams are sampled
from each text every ``STRIDE`` bytes, and each phrase is indexed by the n-grams at its first ``STRIDE`` offsets.
Wherever a phrase occurs, exactly one of its indexed n-grams aligns with a sampled one. A hash join on the n-gram
therefore finds every occurrence, and only those few candidates are compared in full. Matching on bytes is safe because
UTF-8 text contains a phrase if and only if its bytes contain the phrase's bytes.

Two sentinel join keys use negative offsets. ``SHORT_PHRASES`` covers phrases too short to index, and every sampled text
probes it once. ``ALL_PHRASES`` covers every phrase, and very long texts probe it instead of their n-grams: they could
repeat a phrase so often that checking every occurrence would take quadratic time.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import fits_broadcast, lookup_join
from hirelens.sources import materialize

GRAM_BYTES = 4
STRIDE = 3
MAX_SAMPLED_BYTES = 16 * 1024

SHORT_PHRASES, ALL_PHRASES = -STRIDE, -1

# Number of salt buckets used to reduce skew from common n-grams when the index is too large to broadcast.
GRAM_SALT_BUCKETS = 64

# Match only the phrase's first occurrence in the text to avoid duplicate pairs.
IS_FIRST_OCCURRENCE = """
    CASE WHEN needle_at < 0 THEN haystack_at = needle_at AND contains(searched_text, phrase)
         ELSE haystack_at >= needle_at
              AND substring(haystack, haystack_at - needle_at + 1, needle_bytes) = needle
              AND octet_length(substring_index(searched_text, phrase, 1)) = haystack_at - needle_at
    END
"""


class PhraseIndex(NamedTuple):
    """An n-gram index of phrases: its ``entries`` and whether they are small enough to broadcast."""

    entries: DataFrame
    is_small: bool

    @classmethod
    def of(cls, phrases: DataFrame) -> Self:
        """Index ``phrases`` on the ``phrase`` column and check whether the index can be broadcast."""
        entries = _build_index(phrases)
        return cls(entries, fits_broadcast(entries))


def join_phrases(
    df: DataFrame,
    text_col: str,
    phrases: DataFrame | PhraseIndex,
    condition: str = "true",
) -> DataFrame:
    """Join each row of ``df`` to every row of ``phrases`` whose ``phrase`` is a substring of ``text_col``.

    Each pair that satisfies the SQL ``condition`` is returned once, however often the phrase occurs. Nulls never match,
    and the empty phrase matches every text. A small index is broadcast to avoid a shuffle. A larger one is
    shuffle-joined with the distinct texts or, for a streaming DataFrame, with its rows.
    """
    index, can_broadcast = (
        phrases if isinstance(phrases, PhraseIndex) else PhraseIndex.of(phrases)
    )
    if can_broadcast:
        return _probe_index(df, text_col, F.broadcast(index), condition)
    salted_index = index.selectExpr(
        "*", f"explode(sequence(0, {GRAM_SALT_BUCKETS - 1})) AS salt"
    )
    probe_side = df if df.isStreaming else df.select(text_col).distinct()
    salt = F.pmod(F.hash(*probe_side.columns), F.lit(GRAM_SALT_BUCKETS))
    matches = _probe_index(
        probe_side.withColumn("own_salt", salt),
        text_col,
        salted_index,
        "own_salt = salt",
    ).drop("own_salt", "salt")
    return (
        matches if df.isStreaming else lookup_join(df, materialize(matches), [text_col])
    ).where(condition)


def _build_index(phrases: DataFrame) -> DataFrame:
    is_indexable = f"octet_length(phrase) >= {GRAM_BYTES + STRIDE - 1}"
    offsets = f"if({is_indexable}, sequence(0, {STRIDE - 1}), array({SHORT_PHRASES}))"
    return phrases.where("phrase IS NOT NULL").selectExpr(
        "*",
        "CAST(phrase AS binary) AS needle",
        "octet_length(phrase) AS needle_bytes",
        f"explode({offsets} || array({ALL_PHRASES})) AS needle_at",
    )


def _probe_index(
    df: DataFrame, text_col: str, index: DataFrame, condition: str
) -> DataFrame:
    length = f"octet_length(`{text_col}`)"
    offsets = f"sequence({SHORT_PHRASES}, greatest({length} - {GRAM_BYTES}, {SHORT_PHRASES}), {STRIDE})"
    sampled = df.selectExpr(
        "*",
        f"`{text_col}` AS searched_text",
        f"CAST(`{text_col}` AS binary) AS haystack",
    ).selectExpr(
        "*",
        f"explode(if({length} > {MAX_SAMPLED_BYTES}, array({ALL_PHRASES}), {offsets})) AS haystack_at",
    )
    gram_condition = f"{_gram_hash_expr('haystack', 'haystack_at')} = {_gram_hash_expr('needle', 'needle_at')}"
    matches = sampled.join(
        index, F.expr(f"{gram_condition} AND {IS_FIRST_OCCURRENCE} AND ({condition})")
    )
    return matches.drop(
        "searched_text",
        "haystack",
        "haystack_at",
        "needle",
        "needle_bytes",
        "needle_at",
    )


def _gram_hash_expr(binary_col: str, offset_col: str) -> str:
    """Return SQL for an n-gram's join key, hashed because Spark probes integer keys much faster than binary ones."""
    return f"if({offset_col} < 0, {offset_col}, hash(substring({binary_col}, {offset_col} + 1, {GRAM_BYTES})))"
