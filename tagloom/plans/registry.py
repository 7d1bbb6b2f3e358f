"""Every job by name, for the command line and for schedulers that call jobs by name."""

from __future__ import annotations

from tagloom.plans import ingest, insights, mining, profile, reports, tags
from tagloom.streaming import jobs as streams
from tagloom.streaming import reminders

_JOBS = {
    ingest: """
        order_goods_ingest order_goods_quarantine orders_ingest users_ingest web_logs_ingest
    """,
    tags: """
        approx_daily_visitors approx_order_amount_quantiles approx_page_reach approx_top_products
        approx_weekly_visitors browse_duration_latest browse_pages_profile category_ratings goods_bought
        goods_bought_profile login_frequency_top_url order_count order_tags product_view_ratings tag_age_group
        tag_avg_order_amount tag_browse_duration tag_browse_frequency tag_browse_pages tag_consumption_cycle
        tag_gender tag_job tag_last_login_time tag_login_daypart tag_login_frequency tag_login_recency
        tag_marriage tag_max_order_amount tag_nationality tag_payment_method tag_political_status
        tag_register_time tag_zodiac tag_zodiac_month_only user_attribute_tags user_attributes weblog_tags
    """,
    mining: """
        als_evaluate als_tune category_recommendations model_roundtrip product_recommendations rfm_metrics
        rfm_scores tag_spending_power unseen_recommendations
    """,
    profile: """
        category_recommendation_job daily_profile_refresh full_profile_build half_yearly_profile_refresh
        once_profile_build product_recommendation_job profile_upsert spending_power_job stored_profile_refresh
        weekly_profile_refresh yearly_profile_refresh
    """,
    reports: """
        segment_frequent_leo_women segment_high_spend_men segment_refresh tag_distribution
        tag_distribution_report
    """,
    insights: """
        audience_overlap category_bundles category_recommendation_coverage churn_risk last_page_before_order
        linked_accounts page_importance paths_to_order products_bought_together recommendation_backtest
        revenue_by_audience segment_changes segment_lookalikes similar_buyers spending_power_distribution time_to_next_order
        view_purchase_conversion visit_sessions
    """,
    streams: """
        stream_browse_duration stream_browse_frequency stream_browse_pages stream_login_frequency
        stream_order_tags stream_product_view_ratings stream_profile_refresh stream_web_logs_dedup
    """,
    reminders: "stream_unbought_views",
}


def jobs() -> dict:
    """Job name to function of ``(spark, data_dir, ...)``."""
    found = {name: getattr(module, name) for module, names in _JOBS.items() for name in names.split()}
    return dict(sorted(found.items()))
