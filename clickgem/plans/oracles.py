"""Reference SQL of the jobs that plain SQL can state, collected by query name.

Each statement lives beside its job as a ``*_SQL`` constant; this module only
gathers them. They are written for DuckDB over the input tables registered as
views under their names, and the test suite compares each job with its statement.
"""

from __future__ import annotations

from clickgem.operators import explore, geo, load_profile, marts, reports, staging
from clickgem.sources import raw_events
from clickgem.streaming import landing


def oracle_queries() -> dict[str, str]:
    return {
        "restore_raw_events": raw_events.RESTORE_RAW_EVENTS_SQL,
        "sample_document": explore.SAMPLE_DOCUMENT_SQL,
        "upsert_ip_locations": geo.UPSERT_IP_LOCATIONS_SQL,
        "source_freshness": reports.SOURCE_FRESHNESS_SQL,
        "count_documents": explore.COUNT_DOCUMENTS_SQL,
        "event_distribution": explore.EVENT_DISTRIBUTION_SQL,
        "time_range": explore.TIME_RANGE_SQL,
        "option_shape_distribution": explore.OPTION_SHAPE_DISTRIBUTION_SQL,
        "field_profile": explore.FIELD_PROFILE_SQL,
        "extract_unique_ips": geo.EXTRACT_UNIQUE_IPS_SQL,
        "valid_ips": geo.VALID_IPS_SQL,
        "geolocate_ips": geo.GEOLOCATE_IPS_SQL,
        "geolocate_unique_ips": geo.GEOLOCATE_UNIQUE_IPS_SQL,
        "read_landed_locations": load_profile.READ_LANDED_LOCATIONS_SQL,
        "product_profile": load_profile.PRODUCT_PROFILE_SQL,
        "stg_locations": staging.STG_LOCATIONS_SQL,
        "stg_options": staging.STG_OPTIONS_SQL,
        "read_landed_products": load_profile.READ_LANDED_PRODUCTS_SQL,
        "stg_products": staging.STG_PRODUCTS_SQL,
        "dim_products": marts.DIM_PRODUCTS_SQL,
        "star_quality_checks": reports.STAR_QUALITY_CHECKS_SQL,
        "dim_options": marts.DIM_OPTIONS_SQL,
        "route_landing_files": landing.ROUTE_LANDING_FILES_SQL,
        "load_once": landing.LOAD_ONCE_SQL,
        "load_landing_files": landing.LOAD_LANDING_FILES_SQL,
        "row_counts": load_profile.ROW_COUNTS_SQL,
        "loaded_event_distribution": load_profile.LOADED_EVENT_DISTRIBUTION_SQL,
        "stream_event_distribution": load_profile.LOADED_EVENT_DISTRIBUTION_SQL,
        "null_profile": load_profile.NULL_PROFILE_SQL,
        "distinct_profile": load_profile.DISTINCT_PROFILE_SQL,
        "location_profile": load_profile.LOCATION_PROFILE_SQL,
        "stg_cart_products": staging.STG_CART_PRODUCTS_SQL,
        "parse_prices": staging.PARSE_PRICES_SQL,
        "cart_prices_usd": staging.CART_PRICES_USD_SQL,
        "dim_customers": marts.DIM_CUSTOMERS_SQL,
        "dim_devices": marts.DIM_DEVICES_SQL,
        "dim_locations": marts.DIM_LOCATIONS_SQL,
        "dim_date": marts.DIM_DATE_SQL,
        "date_spine": marts.DATE_SPINE_SQL,
        "fact_sales_order": marts.FACT_SALES_ORDER_SQL,
        "daily_event_counts": reports.DAILY_EVENT_COUNTS_SQL,
        "daily_sales_by_country": reports.DAILY_SALES_BY_COUNTRY_SQL,
        "product_sales_ranking": reports.PRODUCT_SALES_RANKING_SQL,
    }
