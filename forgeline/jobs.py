"""Every job of the package by name, for the command line.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
tables as ``<name>.parquet``, plus optional keyword parameters, and returns a
DataFrame.
"""

from __future__ import annotations

from forgeline.plans import (
    activity,
    approx,
    build,
    contributors,
    erasure,
    history,
    identity,
    incremental,
    landing_gaps,
    landing_jobs,
    model_jobs,
    prediction,
    previews,
    profiling,
    quality,
    repairs,
    reports,
    retention,
    reviews,
)
from forgeline.streaming import bronze_streams

JOBS = {
    # staging and gold models
    "stg_repositories": model_jobs.stg_repositories_job,
    "stg_commits": model_jobs.stg_commits_job,
    "stg_pull_requests": model_jobs.stg_pull_requests_job,
    "dim_repositories": model_jobs.dim_repositories_job,
    "dim_authors": model_jobs.dim_authors_job,
    "fct_commits": model_jobs.fct_commits_job,
    "fct_pull_requests": model_jobs.fct_pull_requests_job,
    "mart_repository_overview": model_jobs.mart_repository_overview_job,
    # reports and dashboards
    "audit_gold": reports.audit_gold_job,
    "repository_comparison": reports.repository_comparison_job,
    "pr_lead_time": reports.pr_lead_time_job,
    "language_summary": reports.language_summary_job,
    "owner_summary": reports.owner_summary_job,
    "contributor_activity": reports.contributor_activity_job,
    "case_variant_authors": reports.case_variant_authors_job,
    "commits_with_author_id": reports.commits_with_author_id_job,
    "author_repo_contributions": reports.author_repo_contributions_job,
    "commit_distribution": reports.commit_distribution_job,
    "commit_heatmap": reports.commit_heatmap_job,
    "commits_per_repo_day": reports.commits_per_repo_day_job,
    "commit_message_length_stats": reports.commit_message_length_stats_job,
    "new_contributors_monthly": reports.new_contributors_monthly_job,
    "orphan_facts": reports.orphan_facts_job,
    "pr_weekly_throughput": reports.pr_weekly_throughput_job,
    "open_pr_aging": reports.open_pr_aging_job,
    # quality
    "dq_unique": quality.dq_unique_job,
    "dq_not_null": quality.dq_not_null_job,
    "dq_accepted_values": quality.dq_accepted_values_job,
    "dq_relationships": quality.dq_relationships_job,
    "quality_report": build.quality_report_job,
    # landing and loading
    "landed_documents": landing_jobs.landed_documents_job,
    "explode_landed_records": landing_jobs.explode_landed_records_job,
    "validate_landed_files": landing_jobs.validate_landed_files_job,
    "profile_arrays": landing_jobs.profile_arrays_job,
    "land_records_by_day": landing_jobs.land_records_by_day_job,
    "load_bronze": landing_jobs.load_bronze_job,
    "restart_interrupted_load": build.restart_interrupted_load_job,
    "landed_history_gaps": landing_gaps.landed_history_gaps_job,
    # upkeep of the logs
    "archive_superseded_bronze": retention.archive_superseded_bronze_job,
    "erase_contributors": erasure.erase_contributors_job,
    # profiling
    "profile_counts": profiling.profile_counts_job,
    "profile_root_types": profiling.profile_root_types_job,
    "bronze_load_summary": profiling.bronze_load_summary_job,
    "duplicate_bronze_rows": profiling.duplicate_bronze_rows_job,
    "profile_keys": profiling.profile_keys_job,
    "profile_keys_by_load": profiling.profile_keys_by_load_job,
    "profile_paths": profiling.profile_paths_job,
    "payload_cast_failures": profiling.payload_cast_failures_job,
    "validate_bronze_envelope": profiling.validate_bronze_envelope_job,
    "quarantine_unkeyed_payloads": profiling.quarantine_unkeyed_payloads_job,
    "table_inventory": build.table_inventory_job,
    # histories and identities
    "shared_commit_shas": history.shared_commit_shas_job,
    "repositories_with_multiple_names": history.repositories_with_multiple_names_job,
    "repository_star_history": history.repository_star_history_job,
    "pull_request_state_history": history.pull_request_state_history_job,
    "author_identity_clusters": identity.author_identity_clusters_job,
    # previews
    "preview_repositories": previews.preview_repositories_job,
    "preview_commits": previews.preview_commits_job,
    "preview_pull_requests": previews.preview_pull_requests_job,
    "preview_table": previews.preview_table_job,
    # builds and incremental maintenance
    "build_models": build.build_models_job,
    "nightly_refresh": build.nightly_refresh_job,
    "stg_pull_requests_as_of": incremental.stg_pull_requests_as_of_job,
    "upsert_stg_repositories": incremental.upsert_stg_repositories_job,
    "upsert_stg_commits": incremental.upsert_stg_commits_job,
    "upsert_stg_pull_requests": incremental.upsert_stg_pull_requests_job,
    "refresh_mart_incrementally": incremental.refresh_mart_incrementally_job,
    # streams
    "stream_landed_files_to_bronze": bronze_streams.stream_landed_files_to_bronze_job,
    "stream_latest_commits": bronze_streams.stream_latest_commits_job,
    "stream_pr_counts_per_repo": bronze_streams.stream_pr_counts_per_repo_job,
    "stream_bronze_load_counts": bronze_streams.stream_bronze_load_counts_job,
    # estimates and models
    "approx_distinct_committers": approx.approx_distinct_committers_job,
    "approx_daily_active_authors": approx.approx_daily_active_authors_job,
    "approx_resolution_quantiles": approx.approx_resolution_quantiles_job,
    "pr_merge_prediction": prediction.pr_merge_prediction_job,
    # activity views
    "bot_activity_share": activity.bot_activity_share_job,
    "repository_rename_history": activity.repository_rename_history_job,
    # contributors
    "pr_author_merge_rates": contributors.pr_author_merge_rates_job,
    "commit_author_timezones": contributors.commit_author_timezones_job,
    "contributor_retention": contributors.contributor_retention_job,
    "repository_bus_factor": contributors.repository_bus_factor_job,
    "related_repositories": contributors.related_repositories_job,
    # reviews
    "stg_pull_request_events": reviews.stg_pull_request_events_job,
    "time_to_first_review": reviews.time_to_first_review_job,
    "reviewer_load": reviews.reviewer_load_job,
    "suggest_reviewers": reviews.suggest_reviewers_job,
    # repairs of the logs
    "revert_load": repairs.revert_load_job,
    "repair_repository_names": repairs.repair_repository_names_job,
}
