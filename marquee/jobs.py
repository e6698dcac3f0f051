"""Job registry. Each job takes a SparkSession and a source and returns a DataFrame."""

from marquee.audits import fact as fact_audits
from marquee.audits import invoices as invoice_audits
from marquee.audits import source as source_audits
from marquee.audits import tickets as ticket_audits
from marquee.models import (
    anomalies,
    audiences,
    baskets,
    demand,
    forecast,
    pricing,
    recommendations,
)
from marquee.models import customers as customer_models
from marquee.plans import (
    database,
    export,
    extract,
    incremental,
    invoice_changes,
    live_extract,
    load,
    movie_changes,
    repair,
    staging,
    strict,
)
from marquee.reports import (
    cinemas,
    customers,
    deferrals,
    estimates,
    movies,
    products,
    takings,
)
from marquee.sources import invoice_dump
from marquee.star import dimensions, discounts, facts, masters, sales
from marquee.streaming import purchases as purchase_streams
from marquee.streaming import star as star_streams
from marquee.streaming import takings as takings_streams

JOBS_BY_TOPIC = {
    "Extract": (
        extract.source_extract,
        extract.extract_purchases,
        live_extract.consistent_snapshot,
        extract.invoice_sample_extract,
        invoice_dump.invoice_dump_ingest,
    ),
    "Transform": (
        dimensions.dim_date,
        dimensions.dim_date_by_second,
        dimensions.dim_date_daily,
        dimensions.dim_movie,
        dimensions.dim_cinema,
        dimensions.dim_product,
        sales.ticket_screenings,
        sales.ticket_sales,
        facts.fact_sales_revenue,
        facts.fact_line_items,
        facts.fact_tickets_complete,
        discounts.discount_allocation,
        staging.star_transform,
    ),
    "Load": (
        load.star_load,
        load.load_dim_date,
        load.load_dim_movie,
        load.load_dim_cinema,
        load.load_dim_product,
        load.load_fact_sales_revenue,
        staging.load_staged,
        strict.star_load_or_fail,
        strict.star_load_strict,
        database.database_load,
        database.load_between_databases,
        export.wide_sales_export,
    ),
    "Maintain": (
        incremental.update_star,
        incremental.star_refresh,
        incremental.append_new_sales,
        incremental.fact_incremental_load,
        incremental.date_surrogate_keys,
        invoice_changes.invoice_change_merge,
        invoice_changes.fact_change_merge,
        movie_changes.dim_movie_upsert,
        movie_changes.dim_movie_history,
        masters.dimension_master_map,
        repair.repair_fact,
    ),
    "Audit": (
        source_audits.source_profile,
        source_audits.foreign_key_audit,
        source_audits.date_key_audit,
        fact_audits.join_attrition,
        fact_audits.fact_revenue_bridge,
        fact_audits.dropped_sales,
        fact_audits.star_integrity_check,
        invoice_audits.invoice_reconciliation,
        invoice_audits.duplicate_invoices,
        invoice_audits.invoice_id_gaps,
        invoice_audits.invoice_lateness,
        invoice_audits.compare_invoice_extracts,
        ticket_audits.double_sold_seats,
        ticket_audits.ticket_price_outliers,
        ticket_audits.cinema_silent_days,
        ticket_audits.room_schedule_conflicts,
        ticket_audits.room_overruns,
    ),
    "Report": (
        cinemas.cinema_daily_revenue,
        cinemas.cinema_monthly_growth,
        cinemas.cinema_peak_hour,
        cinemas.showtime_occupancy,
        cinemas.booking_lead_times,
        movies.weekly_box_office,
        movies.movie_run_curve,
        movies.genre_revenue_split,
        movies.genre_revenue_as_of,
        movies.movie_audience_overlap,
        takings.revenue_calendar_rollup,
        takings.ticket_revenue_cube,
        takings.discount_depth,
        takings.net_revenue_by_item,
        takings.revenue_restatements,
        deferrals.deferred_ticket_revenue,
        products.concession_attach_rate,
        products.top_products_per_cinema,
        products.product_abc_classes,
        products.movie_product_affinity,
        customers.customer_rfm,
        customers.customer_cohort_retention,
        estimates.approx_distinct_audience,
        estimates.approx_invoice_quantiles,
        estimates.approx_heavy_hitters,
    ),
    "Stream": (
        star_streams.stream_fact_sales_revenue,
        star_streams.stream_dim_date,
        takings_streams.stream_hourly_revenue,
        takings_streams.stream_daily_close,
        takings_streams.stream_corrected_daily_totals,
        purchase_streams.stream_invoice_assembly,
        purchase_streams.stream_showtime_seats,
        purchase_streams.stream_customer_visits,
    ),
    "Model": (
        demand.showtime_demand_model,
        forecast.cinema_ticket_forecast,
        demand.movie_cinema_demand_factors,
        pricing.ticket_price_elasticity,
        customer_models.concession_propensity_model,
        customer_models.customer_return_model,
        customer_models.customer_segments,
        recommendations.movie_recommendations,
        audiences.lookalike_audience,
        audiences.cinema_catchment_groups,
        baskets.frequent_product_sets,
        anomalies.invoice_anomaly_scores,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
