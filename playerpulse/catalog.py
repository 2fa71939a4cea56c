"""Every batch job of the study by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playerpulse.plans import activity, chat, classifier, geography, modelling, profile, purchases, refresh, report, segments, statistics, teams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "user_profile": profile.user_profile,
    "first_session_per_user": profile.first_session_per_user,
    "purchase_rollup": profile.purchase_rollup,
    "game_rollup": profile.game_rollup,
    "ad_rollup": profile.ad_rollup,
    "team_user_count": profile.team_user_count,
    "users_only_in_logs": profile.users_only_in_logs,
    "modelling_set": modelling.modelling_set,
    "category_codes": modelling.category_codes_job,
    "inactive_users": modelling.inactive_users,
    "hit_rate_fences": modelling.hit_rate_fences,
    "approx_hit_rate_fences": modelling.approx_hit_rate_fences,
    "hit_rate_box_outliers": modelling.hit_rate_box_outliers,
    "class_balance": modelling.class_balance,
    "hit_rate_threshold": modelling.hit_rate_threshold,
    "balanced_modelling_set": modelling.balanced_modelling_set,
    "train_test_split": classifier.train_test_split,
    "hit_rate_classifier": classifier.hit_rate_classifier,
    "hit_rate_classifier_no_leak": classifier.hit_rate_classifier_no_leak,
    "classifier_accuracy": classifier.classifier_accuracy,
    "confusion_matrix": classifier.confusion_matrix,
    "binary_confusion_counts": classifier.binary_confusion_counts,
    "classification_report": classifier.classification_report,
    "naive_bayes_model": classifier.naive_bayes_model,
    "naive_bayes_scores": classifier.naive_bayes_scores,
    "player_segments": segments.player_segments,
    "kmeans_centers": segments.kmeans_centers,
    "kmeans_elbow": segments.kmeans_elbow,
    "segment_count_choice": segments.segment_count_choice,
    "kmeans_assign": segments.kmeans_assign,
    "kmeans_cost": segments.kmeans_cost,
    "segment_summary": segments.segment_summary,
    "platform_share": statistics.platform_share,
    "platform_means": statistics.platform_means,
    "platform_engagement": statistics.platform_engagement,
    "describe_profile": statistics.describe_profile,
    "approx_describe_profile": statistics.approx_describe_profile,
    "describe_modelling_set": statistics.describe_modelling_set,
    "profile_correlations": statistics.profile_correlations,
    "platform_box_stats": statistics.platform_box_stats,
    "approx_platform_box_stats": statistics.approx_platform_box_stats,
    "profile_null_audit": statistics.profile_null_audit,
    "raw_null_audit": statistics.raw_null_audit,
    "team_click_totals": teams.team_click_totals,
    "most_active_teams": teams.most_active_teams,
    "team_engagement_summary": teams.team_engagement_summary,
    "user_coordinates": geography.user_coordinates,
    "user_geo_distribution": geography.user_geo_distribution,
    "geo_grid_distribution": geography.geo_grid_distribution,
    "map_zoom_clusters": geography.map_zoom_clusters,
    "chat_rejects": chat.chat_rejects,
    "chat_graph_vertices": chat.chat_graph_vertices,
    "chat_graph_edges": chat.chat_graph_edges,
    "team_chat_paths": chat.team_chat_paths,
    "top_team_chat_paths": chat.top_team_chat_paths,
    "unique_key_violations": chat.unique_key_violations,
    "team_chat_activity": chat.team_chat_activity,
    "chat_session_lifetimes": chat.chat_session_lifetimes,
    "chat_influence": chat.chat_influence,
    "daily_activity": activity.daily_activity,
    "weekly_retention": activity.weekly_retention,
    "play_sessions": activity.play_sessions,
    "ad_attribution": activity.ad_attribution,
    "team_history": activity.team_history,
    "ad_conversion": purchases.ad_conversion,
    "revenue_report": purchases.revenue_report,
    "purchase_forecast": purchases.purchase_forecast,
    "study_report": report.study_report,
    "engagement_refresh": refresh.engagement_refresh,
}
