"""Registry of jobs that can be run by name. A job takes a session and its locations, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelens.ingest import archive, collector, feed, history, validation, warehouse
from hirelens.jobs import (
    audit,
    backfill,
    housekeeping,
    recovery,
    refresh,
    restatement,
    weekly,
)
from hirelens.models import embeddings, forecast, labels, pay, segments, suggestions
from hirelens.plans import breakdowns, stages
from hirelens.reports.coverage import losses, matches, phrases
from hirelens.reports.demand import distinct, reposts, series, structure
from hirelens.reports.pay import distribution, means
from hirelens.reports.skills import frequency, learning, profiles, spelling, together
from hirelens.streaming import collector as collector_streams
from hirelens.streaming import marts as mart_streams
from hirelens.streaming import postings as posting_streams

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Writing the marts": (
        weekly.daily_run,
        weekly.weekly_metrics,
        weekly.weekly_skills,
        weekly.weekly_run_from_archive,
        backfill.backfill_run,
        backfill.backfill_metrics,
        backfill.backfill_skills,
    ),
    "Maintaining the marts": (
        recovery.weekly_run_resume,
        recovery.weekly_metrics_upsert,
        recovery.weekly_skills_replace,
        recovery.missed_weeks_metrics,
        recovery.missed_weeks_skills,
        backfill.new_profession_backfill,
        restatement.profession_change_restatement,
        refresh.refresh_daily_metrics,
        refresh.backfill_metrics_refresh,
        audit.mart_run_audit,
        audit.metrics_mart_reconciliation,
        audit.metrics_mart_repair,
        housekeeping.import_marts,
        housekeeping.read_mart,
        housekeeping.unused_folders,
    ),
    "Ingest": (
        archive.extract_vacancies,
        archive.extract_professions,
        archive.vacancies_daily_archive,
        warehouse.postings_warehouse_load,
        feed.feed_load,
        feed.feed_field_census,
        feed.feed_upsert,
        validation.vacancies_validation,
        history.vacancy_salary_history,
        collector.collector_retry_list,
        collector.collection_gaps,
    ),
    "Coverage": (
        matches.profession_match,
        matches.profession_overlap,
        matches.primary_profession_counts,
        matches.collector_match_agreement,
        phrases.profession_phrase_audit,
        phrases.unmatched_titles,
        phrases.new_phrase_candidates,
        phrases.misspelt_title_matches,
        losses.metrics_coverage_loss,
        losses.weekly_late_rows,
    ),
    "Pay": (
        means.weekly_salary_in_rur,
        means.one_sided_salary_estimate,
        means.city_pay_index,
        means.schedule_pay_index,
        distribution.salary_percentiles,
        distribution.approx_salary_quantiles,
        distribution.salary_histogram,
        distribution.salary_outliers,
        distribution.salary_trend,
    ),
    "Demand": (
        distinct.weekly_distinct_postings,
        distinct.deduplicated_weekly_metrics,
        distinct.trailing_week_daily,
        distinct.market_cube,
        distinct.approx_distinct_postings,
        series.weekly_demand_change,
        series.open_postings_daily,
        series.listing_survival,
        series.demand_spikes,
        structure.schedule_mix_by_experience,
        structure.city_specialisation,
        structure.area_rollup,
        reposts.repost_chains,
    ),
    "Skills": (
        frequency.monthly_skill_shares,
        frequency.top_skills_per_city,
        frequency.skills_by_experience,
        frequency.skill_rank_moves,
        frequency.trending_skills,
        frequency.approx_frequent_skills,
        profiles.distinctive_skills,
        profiles.skill_pay_premium,
        profiles.profession_similarity,
        learning.skill_learning_path,
        together.skill_pairs,
        together.frequent_skill_sets,
        together.skill_centrality,
        together.skill_communities,
        spelling.skill_spelling_map,
        spelling.canonical_weekly_skills,
    ),
    "Streams": (
        mart_streams.stream_weekly_metrics,
        mart_streams.stream_weekly_skills,
        posting_streams.stream_new_postings,
        posting_streams.stream_listing_spells,
        collector_streams.stream_feed_health,
        collector_streams.stream_request_deliveries,
    ),
    "Models": (
        pay.salary_model,
        labels.profession_classifier,
        labels.experience_classifier,
        forecast.demand_forecast,
        segments.posting_segments,
        suggestions.skill_suggestions,
        embeddings.skill_embeddings,
    ),
    "Tracing a mart figure": (
        stages.source_postings,
        stages.title_normalize,
        stages.title_contains_filter,
        stages.salary_midpoint,
        stages.currency_filter,
        stages.trailing_week_filter,
        stages.dated_postings_filter,
        stages.nonempty_skills_filter,
        stages.postings_projection,
        breakdowns.posting_count_avg_salary,
        breakdowns.posting_count_avg_salary_by_date,
        breakdowns.pivot_experience_count,
        breakdowns.pivot_experience_count_by_date,
        breakdowns.pivot_experience_avg_salary,
        breakdowns.pivot_experience_avg_salary_by_date,
        breakdowns.pivot_schedule_count,
        breakdowns.pivot_schedule_count_by_date,
        breakdowns.join_metric_parts,
        breakdowns.join_metric_parts_by_date,
        breakdowns.skill_counts,
        breakdowns.skill_counts_by_date,
        breakdowns.top_skills_weekly,
        breakdowns.top_skills_backfill,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
