"""Tests for matching job titles to professions."""

import random
from collections import Counter

import pytest

from hirelens.operators.matching import match_professions
from hirelens.operators.phrases import join_phrases
from hirelens.reports.coverage.phrases import find_fuzzy_matches
from tests.brute_force import edit_distance
from tests.compare import to_multiset
from tests.samples import make_table_df, posting, make_profession, make_df


def matches(spark, titles, professions, **options) -> Counter:
    vacancies_df = make_table_df(
        spark, "vacancies", [posting(title=title) for title in titles]
    )
    matched_df = match_professions(
        vacancies_df, make_table_df(spark, "professions", professions), **options
    )
    return to_multiset(matched_df.select("profession", "profession_id"))


@pytest.mark.usefixtures("either_join")
def test_join_phrases_matches_brute_force_substring_search(spark):
    # A small alphabet of 1- to 4-byte characters makes phrases overlap and repeat at every alignment.
    rng = random.Random(1)
    alphabet = "aaaбб€🚀 "
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)
    ] + [None]
    texts += ["a" * 5000 + "€б🚀", "x" * 200_000 + "aaa€б🚀" * 20_000]
    phrases = {
        "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(200)
    } | {"", "aaa€б🚀", None}

    texts_df = make_df(spark, "text string", zip(texts))
    result_df = join_phrases(
        texts_df, "text", make_df(spark, "phrase string", zip(phrases))
    )

    expected = Counter(
        (t, p) for t in texts for p in phrases if None not in (t, p) and p in t
    )
    assert to_multiset(result_df) == expected


@pytest.mark.usefixtures("either_join")
def test_row_is_returned_once_per_matching_profession(spark):
    titles = ["Java, джава and java", "JavaScript Data-Engineer", "cook", "cook"]
    professions = [
        make_profession(1, "java", "джава"),
        make_profession(2, None, "data engineer"),
        make_profession(3, "cook", "cook"),
    ]
    assert matches(spark, titles, professions) == {
        ("Java, джава and java", 1): 1,
        ("JavaScript Data-Engineer", 1): 1,
        ("JavaScript Data-Engineer", 2): 1,
        ("cook", 3): 2,
    }


def test_phrases_are_literal_and_not_normalized(spark):
    titles = [
        "Data-Engineer",
        "data–engineer",
        "data engineer",
        "100 x",
        "abnet",
        "C++",
    ]
    professions = [
        make_profession(1, "Data", "data-engineer"),
        make_profession(2, "data engineer"),
        make_profession(3, "100%", "100_x"),
        make_profession(4, ".net", "c++"),
    ]
    assert matches(spark, titles, professions) == {
        ("Data-Engineer", 2): 1,
        ("C++", 4): 1,
    }


def test_empty_phrase_matches_any_title_and_null_never_matches(spark):
    professions = [make_profession(1, ""), make_profession(2, None, None)]
    assert matches(spark, ["cook", "", None], professions) == {
        ("cook", 1): 1,
        ("", 1): 1,
    }


def test_titles_are_lowercased_with_full_unicode_case_mapping(spark):
    titles = ["İSTANBUL", "ΟΔΟΣ", "STRAẞE"]
    professions = [make_profession(i, title.lower()) for i, title in enumerate(titles)]
    assert matches(spark, titles, professions) == {
        (title, i): 1 for i, title in enumerate(titles)
    }


@pytest.mark.usefixtures("either_join")
def test_with_market_adds_null_profession_row_per_posting(spark):
    actual = matches(
        spark, ["cook", "porter", None], [make_profession(1, "cook")], with_market=True
    )
    assert actual == {
        ("cook", 1): 1,
        ("cook", None): 1,
        ("porter", None): 1,
        (None, None): 1,
    }


def test_duplicate_profession_id_raises(spark):
    with pytest.raises(ValueError, match=r"repeated profession_id \[7]"):
        matches(
            spark,
            ["cook"],
            [
                make_profession(7, "cook"),
                make_profession(7, "chef"),
                make_profession(8, "cook"),
            ],
        )


def test_fuzzy_matching_finds_substrings_at_edit_distance_one(spark):
    rng = random.Random(2)
    titles = {
        "".join(rng.choices("aaб.\n", k=rng.randrange(4, 12))) for _ in range(500)
    }
    phrases = {1: "aaб.aa", 2: "a.aбaб.", 3: "aбaб."}

    vacancies_df = make_table_df(
        spark, "vacancies", [posting(title=title) for title in titles]
    )
    result_df = find_fuzzy_matches(
        vacancies_df,
        make_table_df(
            spark, "professions", [make_profession(*entry) for entry in phrases.items()]
        ),
    )

    def is_fuzzy_match(title: str, phrase: str) -> bool:
        substrings = (
            title[start:end] for end in range(len(title) + 1) for start in range(end)
        )
        return len(phrase) >= 6 and any(
            edit_distance(substring, phrase) == 1 for substring in substrings
        )

    unmatched = [
        title
        for title in titles
        if not any(phrase in title for phrase in phrases.values())
    ]
    expected = Counter(
        (title, n, 1)
        for title in unmatched
        for n, phrase in phrases.items()
        if is_fuzzy_match(title, phrase)
    )
    assert expected and to_multiset(result_df) == expected
