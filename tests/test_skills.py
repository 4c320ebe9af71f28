"""Tests for skill reports that have no SQL cross-check, and for the code paths that handle very long skill lists."""

import random
from collections import Counter

import pytest

from hirelens.crosscheck import get_crosscheck_sql
from hirelens.operators import cooccurrence
from hirelens.reports.skills.lists import SkillSets
from hirelens.reports.skills.learning import skill_learning_path
from hirelens.reports.skills.spelling import (
    canonical_weekly_skills,
    skill_spelling_map,
    build_spelling_map,
)
from hirelens.reports.skills.together import (
    compute_pair_associations,
    skill_centrality,
    skill_communities,
    skill_pairs,
)
from hirelens.sources import read_vacancies
from tests import brute_force
from tests.compare import assert_matches_sql, to_multiset, run_sql
from tests.samples import make_table_df, posting


def query_skill_edges(source: str) -> dict[tuple[str, str], int]:
    return {
        (a, b): weight
        for a, b, weight in to_multiset(
            run_sql(source, get_crosscheck_sql("skill_links"))
        )
    }


def test_skewed_posting_is_treated_as_oversized_and_fully_counted(spark, odd_source):
    skill_sets = SkillSets.of(read_vacancies(spark, odd_source))
    assert {row.vacancy_id for row in skill_sets.oversized.collect()} == {2**40}
    assert_matches_sql(
        skill_sets.rows(), odd_source, get_crosscheck_sql("posting_skills")
    )
    assert_matches_sql(
        skill_sets.links(), odd_source, get_crosscheck_sql("skill_links")
    )


def test_pair_counts_include_long_skill_lists(spark, odd_source, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SHORT_BASKET_ITEMS", 2)
    monkeypatch.setattr(cooccurrence, "MAX_BASKET_ITEMS", 4)
    assert_matches_sql(
        skill_pairs(spark, odd_source), odd_source, get_crosscheck_sql("skill_pairs")
    )


def test_rare_skills_are_pruned_before_pair_generation(spark):
    rare_skills_expr = "transform(sequence(1, 1000), n -> id || '/' || n)"
    vacancies_df = spark.range(2000).selectExpr(
        f"array('git', 'sql') || {rare_skills_expr} AS skills"
    )
    assert compute_pair_associations(vacancies_df).collect() == [
        ("git", "sql", 2000, 2000, 2000, 1.0, 1.0, 1.0)
    ]


def test_centrality_matches_reference_pagerank(spark, odd_source):
    edges = query_skill_edges(odd_source)
    rows = skill_centrality(spark, odd_source).collect()
    assert {row.skill: row.score for row in rows} == pytest.approx(
        brute_force.pagerank(edges), rel=1e-8
    )
    for row in rows:
        weights = [weight for edge, weight in edges.items() if row.skill in edge]
        assert (row.link_cnt, row.total_weight) == (len(weights), sum(weights))


def test_communities_are_connected_and_modular(spark, data_dir):
    source = str(data_dir / "sf0.01")
    edges = query_skill_edges(source)
    rows = skill_communities(spark, source).collect()
    community_by_skill = {row.skill: row.community for row in rows}

    assert sorted(row.skill for row in rows) == sorted(
        {skill for edge in edges for skill in edge}
    )
    component_by_skill = brute_force.components(
        (a, b) for a, b in edges if community_by_skill[a] == community_by_skill[b]
    )
    assert community_by_skill == {
        skill: component_by_skill.get(skill, skill) for skill in community_by_skill
    }
    assert {row.community: row.community_size for row in rows} == Counter(
        community_by_skill.values()
    )
    assert brute_force.modularity(edges, community_by_skill) >= 0.25


@pytest.mark.parametrize("report", [skill_centrality, skill_communities])
def test_graph_report_is_empty_without_edges(spark, source_of, report):
    assert report(
        spark, source_of(vacancies=[posting(skills=["a", "b"])] * 9)
    ).isEmpty()


def test_spellings_resolve_through_most_frequent_neighbour(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("aя🚀", k=rng.randint(5, 7))): rng.choice([1, 1, 3, 9, 27])
        for _ in range(250)
    }
    counts |= {"long " * 400 + "skill": 3, "long " * 400 + "skil": 1}
    rows = [
        posting(skills=[skill for skill, count in counts.items() if count > n])
        for n in range(27)
    ]

    def resolve_canonical(skill: str, hops: int = 0) -> tuple[str, int]:
        candidates = (
            other
            for other in counts
            if min(len(skill), len(other)) >= 6 and abs(len(other) - len(skill)) <= 1
        )
        frequent_candidates = [
            (-counts[other], other)
            for other in candidates
            if counts[other] >= 3 * counts[skill]
        ]
        matches = [
            entry
            for entry in frequent_candidates
            if brute_force.edit_distance(skill, entry[1]) == 1
        ]
        return (
            resolve_canonical(min(matches)[1], hops + 1) if matches else (skill, hops)
        )

    expected = Counter(
        (skill, count, *resolve_canonical(skill)) for skill, count in counts.items()
    )
    assert max(hops for *_, hops in expected) >= 2
    assert (
        to_multiset(build_spelling_map(make_table_df(spark, "vacancies", rows)))
        == expected
    )


def test_very_long_misspelling_is_mapped_and_counted_as_canonical_skill(
    spark, source_of
):
    canonical = "".join(random.Random(2).choices("abcя🚀", k=100_000))
    misspelt = canonical[:70_000] + canonical[70_001:]
    source = source_of(
        vacancies=[
            posting(skills=[skill])
            for skill in (canonical, canonical, canonical, misspelt)
        ]
    )

    assert to_multiset(skill_spelling_map(spark, source)) == {
        (canonical, 3, canonical, 0): 1,
        (misspelt, 1, canonical, 1): 1,
    }
    assert to_multiset(
        canonical_weekly_skills(spark, source).select("name", "cnt")
    ) == {(canonical, 4): 1}


@pytest.mark.usefixtures("either_join")
def test_learning_path_picks_skill_with_highest_coverage_gain(spark, source_of):
    rng, max_steps = random.Random(4), 6
    skills_by_profession = {
        1: [set(rng.choices("abcdefghiя", k=rng.randint(2, 9))) for _ in range(150)],
        2: [{"x", "y", "z"}, {"x", "y", "z"}, {"z", "y"}, {"w"}],
    }
    expected = []
    for profession_id, skill_sets in skills_by_profession.items():
        counts, selected_skills = (
            Counter(skill for skills in skill_sets for skill in skills),
            set(),
        )
        for step in range(1, min(max_steps, len(counts)) + 1):
            gains = Counter(
                min(skills - selected_skills)
                for skills in skill_sets
                if len(skills - selected_skills) == 1
            )
            best_skill = min(
                (-gains[skill], -counts[skill], skill)
                for skill in counts.keys() - selected_skills
            )[2]
            selected_skills.add(best_skill)
            covered_cnt = sum(skills <= selected_skills for skills in skill_sets)
            expected.append(
                (
                    profession_id,
                    step,
                    best_skill,
                    counts[best_skill],
                    gains[best_skill],
                    covered_cnt,
                    covered_cnt / len(skill_sets),
                )
            )
    titles = {1: "data engineer", 2: "java"}
    rows = [
        posting(0, titles[key], skills=[*skills, f" {min(skills).upper()}", None])
        for key in skills_by_profession
        for skills in skills_by_profession[key]
    ]

    paths_df = skill_learning_path(
        spark, source_of(vacancies=[*rows, posting(skills=[" "])]), max_steps
    )

    assert sorted(paths_df.collect()) == expected
