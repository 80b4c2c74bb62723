"""Registry of the jobs and streams that the CLI can run by name."""

from viewtally.plans.channels import identity, leaders, scorecards
from viewtally.plans.exports import (
    archives,
    cleanup,
    deliveries,
    ingestion,
    inspection,
    legacy,
    monthly,
    purge,
    quoted_times,
    rejoin,
    repair,
    typed,
    validation,
)
from viewtally.plans.incremental import (
    channel_totals,
    date_counts,
    title_history,
    video_stats,
)
from viewtally.plans.models import categories, forecast, segments, suspect_counts
from viewtally.plans.monitoring import arrivals
from viewtally.plans.publishing import periods
from viewtally.plans.reports import (
    chain,
    history,
    markets,
    normalize,
    rankings,
    top_ten,
)
from viewtally.plans.sketches import distinct_counts, heavy_hitters, quantiles
from viewtally.plans.videos import (
    correlations,
    lifecycle,
    popularity,
    spread,
    warehouse,
)
from viewtally.streaming import export_streams, feed_streams

JOBS = (
    normalize.normalize_publish_dates,
    normalize.export_merged_csv,
    top_ten.top_channels_by_views,
    top_ten.top_publish_dates,
    chain.run_all_jobs,
    chain.run_all_jobs_on_uploads,
    markets.run_reports_per_market,
    history.backfill_daily_reports,
    rankings.top_keys_by_measure,
    rankings.channel_ranking_full,
    rankings.publish_date_ranking_full,
    rankings.top_channels_on_top_dates,
    rankings.top_dates_by_distinct_videos,
    ingestion.ingest_uploaded_files,
    inspection.read_text_files,
    inspection.split_fields,
    inspection.select_export_fields,
    inspection.extract_report_values,
    inspection.profile_export_fields,
    quoted_times.normalize_dates_quote_safe,
    quoted_times.normalization_loss_by_channel,
    validation.validate_export_lines,
    deliveries.find_resent_files,
    deliveries.diff_redelivered_files,
    rejoin.rejoin_broken_records,
    repair.repair_damaged_quoting,
    cleanup.top_channels_after_cleanup,
    typed.load_typed_records,
    legacy.load_legacy_layouts,
    monthly.store_lines_by_publish_month,
    archives.build_market_archives,
    archives.export_feed_as_csv,
    purge.purge_removed_videos,
    arrivals.missing_list_days,
    arrivals.feed_delay_profile,
    channel_totals.merge_channel_totals,
    date_counts.replace_redelivered_files,
    video_stats.upsert_latest_video_stats,
    title_history.merge_video_title_history,
    export_streams.stream_normalize_publish_dates,
    export_streams.stream_top_channels,
    export_streams.stream_publish_date_counts,
    feed_streams.stream_daily_channel_views,
    feed_streams.stream_view_milestones,
    leaders.top_channels_by_latest_views,
    leaders.top_channels_per_category,
    leaders.channel_rank_movement,
    leaders.top_channels_by_gained_views,
    leaders.channel_view_concentration,
    scorecards.channel_engagement,
    scorecards.channel_publish_cadence,
    identity.channel_title_variants,
    identity.channel_rename_groups,
    popularity.top_videos_per_channel,
    popularity.top_tags_by_views,
    lifecycle.daily_view_gains,
    lifecycle.trending_streaks,
    lifecycle.days_to_trend,
    lifecycle.listing_survival,
    spread.market_overlap,
    correlations.engagement_correlations,
    warehouse.build_listing_warehouse,
    periods.publish_calendar_rollup,
    periods.publish_date_rolling_counts,
    periods.publish_weekday_hour,
    heavy_hitters.approx_heavy_channels,
    distinct_counts.approx_distinct_videos,
    quantiles.approx_view_quantiles,
    forecast.forecast_next_day_views,
    categories.predict_video_category,
    segments.cluster_channels,
    suspect_counts.flag_suspect_view_counts,
)

STREAMS = {
    "normalize": export_streams.start_normalizing,
    "top-channels": export_streams.start_channel_report,
    "date-counts": export_streams.start_date_counts,
    "daily-views": feed_streams.start_daily_views,
    "milestones": feed_streams.start_milestone_alerts,
}
