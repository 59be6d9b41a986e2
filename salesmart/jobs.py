"""CLI registry of all jobs and reports that take a SparkSession and a data directory."""

from salesmart.models import (
    delivery,
    forecast,
    imputation,
    recommendations,
    review_risk,
    segments,
)
from salesmart.plans.changes import audit, history, restatement, upsert
from salesmart.plans.customers import activity, growth, value
from salesmart.plans.delivery import fulfilment, places, sellers, track_record, transit
from salesmart.plans.kpis import categories, charts, dashboard, retention, revenue
from salesmart.plans.mart import (
    dimensions,
    facts,
    layout,
    orders,
    sample,
    star,
    surrogate_keys,
)
from salesmart.plans.quality import (
    anomalies,
    mart_tests,
    quarantine,
    reconciliation,
    repairs,
)
from salesmart.plans.sales import baskets, bridge, cube, payments, products
from salesmart.plans.staging import load, review_files, typed
from salesmart.streaming import items, order_changes, reviews, totals

JOBS_BY_SUBJECT = {
    "Staging and typing": (
        load.load_staging,
        load.staged_row_counts,
        load.column_profile,
        typed.build_typed_staging,
        typed.typed_orders,
        typed.typed_order_items,
        typed.typed_order_payments,
        typed.typed_order_reviews,
        typed.typed_products,
        typed.typed_geolocation,
        typed.cast_rejects,
        review_files.stage_review_files,
        review_files.review_file_audit,
    ),
    "The star schema": (
        dimensions.dim_category,
        dimensions.dim_product,
        dimensions.dim_customer,
        dimensions.dim_seller,
        dimensions.dim_date,
        orders.order_payment,
        orders.order_review,
        facts.fact_order_item,
        facts.fact_order,
        facts.fact_wide_extract,
        star.build_star_mart,
        layout.fact_layout_write,
        layout.rollup_benchmark,
        sample.sample_mart,
        surrogate_keys.surrogate_key_mart,
    ),
    "Data quality": (
        mart_tests.qa_report,
        mart_tests.qa_duplicate_keys,
        mart_tests.qa_negative_money,
        mart_tests.qa_orphan_keys,
        mart_tests.qa_review_range,
        quarantine.qa_gate,
        quarantine.fact_quarantine,
        reconciliation.source_reconciliation,
        reconciliation.payment_reconciliation,
        anomalies.order_timeline_violations,
        anomalies.price_outliers,
        anomalies.daily_volume_anomalies,
        repairs.qa_repairable_keys,
        repairs.qa_duplicate_conflicts,
    ),
    "KPIs, charts and the dashboard": (
        revenue.year_month_rollup,
        revenue.monthly_revenue,
        revenue.revenue_fanout_audit,
        categories.top_categories,
        categories.top_category_names,
        retention.cohort_offsets,
        retention.cohort_matrix,
        retention.cohort_matrix_person,
        charts.kpi_chart_data,
        dashboard.state_totals,
        dashboard.delivery_hist,
        dashboard.dashboard_export,
    ),
    "Sales": (
        cube.sales_cube,
        payments.revenue_to_date,
        payments.payment_mix,
        bridge.revenue_bridge,
        products.top_products_per_category,
        products.product_revenue_pareto,
        products.approx_heavy_hitters,
        baskets.basket_pairs,
        baskets.copurchase_groups,
        baskets.category_itemsets,
    ),
    "Customers": (
        value.customer_rfm,
        value.cohort_lifetime_value,
        growth.customer_growth,
        growth.repurchase_curve,
        activity.rolling_active_customers,
        activity.approx_active_customers,
    ),
    "Delivery": (
        places.zip_centroids,
        places.zip_city_names,
        places.delivery_zones,
        transit.delivery_lanes,
        transit.approx_delivery_percentiles,
        transit.freight_by_distance,
        fulfilment.fulfilment_funnel,
        fulfilment.open_order_backlog,
        fulfilment.review_score_by_delay,
        sellers.seller_scorecard,
        sellers.seller_delay_effects,
        track_record.seller_track_record,
    ),
    "Order changes": (
        upsert.orders_upsert,
        upsert.fact_incremental_merge,
        restatement.revenue_restatement,
        audit.order_change_audit,
        history.order_status_history,
        history.customer_address_history,
    ),
    "Streams": (
        items.stream_fact_append,
        items.stream_qa_report,
        totals.stream_state_revenue,
        totals.stream_order_windows,
        order_changes.stream_order_state,
        order_changes.stream_stalled_orders,
        reviews.stream_review_files,
        reviews.stream_order_review_match,
    ),
    "Models": (
        delivery.delivery_days_model,
        delivery.late_delivery_risk,
        review_risk.low_review_risk,
        imputation.category_imputation,
        segments.customer_segments,
        recommendations.product_recommendations,
        forecast.order_forecast,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
