"""Text processing expressions for titles and skill lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_title(title: Column | str = "profession") -> Column:
    """Normalize a title for phrase matching: lowercase it and replace ASCII hyphens with spaces."""
    return F.replace(F.lower(title), F.lit("-"), F.lit(" "))


def clean_skill(skill: Column | str) -> Column:
    """Trim surrounding spaces from a skill and lowercase it."""
    return F.lower(F.trim(skill))


def clean_skills(skills: Column | str = "skills") -> Column:
    """Normalize skills with :func:`clean_skill`, deduplicate them, and drop null or empty values."""
    return F.array_except(
        F.transform(skills, clean_skill), F.array(F.lit(""), F.lit(None))
    )


def explode_computed_array(array_col: str) -> Column:
    """Explode an expensive array column without evaluating it twice.

    When exploding a plain column reference, Catalyst infers a size filter and pushes it below the projection that
    computes the column, evaluating it twice. It infers no such filter for an expression.
    """
    return F.explode(F.coalesce(array_col, F.array()))


def words(text: Column | str, char_class: str = r"\p{L}") -> Column:
    """Tokenize ``text``, in order, into maximal runs of ``char_class``, a regex character class without brackets."""
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0)


def bigrams(tokens_col: str) -> Column:
    """Return each pair of consecutive elements in an array column, joined by a space."""
    next_tokens = F.slice(tokens_col, 2, F.size(tokens_col))
    return F.transform(
        next_tokens,
        lambda token, index: F.concat(F.get(tokens_col, index), F.lit(" "), token),
    )


def regex_literal(text: Column | str) -> Column:
    """Escape ``text`` for literal matching in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash to use as a compact shuffle key for long values. Inputs must be non-null."""
    return F.struct(
        F.xxhash64(*columns).alias("high"),
        F.xxhash64(F.lit(1), *reversed(columns)).alias("low"),
    )
