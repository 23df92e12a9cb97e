"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(`raw_events`, `product_catalog`, `product_changes`, `daily_forecast`, one
Parquet file each) and returns a DataFrame.

Reports build silver and gold from the raw tables in one plan. Jobs that
store tables write versioned tables under a fresh folder inside the session's
checkpoint directory and return a read of what they stored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import collapse_doubled_quotes as fn_collapse
from vitrine.functions.text import strip_outer_quotes as fn_strip
from vitrine.functions.text import trim_spaces
from vitrine.functions.timeparse import parse_event_time
from vitrine.plans import analytics, erasure, journeys, medallion, products, profiles, propensity, quality
from vitrine.schemas import LAYERS
from vitrine.session import new_work_root
from vitrine.sources.given import read_given
from vitrine.sources.versioned import VersionedTable, create_layers

FORECAST_MEASURES = profiles.FORECAST_MEASURES
SESSION_COLUMNS = ["user_id", "event_ts", "event_type", "traffic_source"]
PROFILE_COLUMNS = ["user_id", "event_ts", "event_id", "age", "gender", "monthly_income_k", "region", "os"]
GOLD_MEASURES = ["age", "monthly_income_k", "click_seconds", "support_chats", "active_coupons", "nps_score",
                 "days_since_last_visit", "price"]


# --------------------------------------------------------------------------- inputs
def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_given(spark, folder, "raw_events")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return medallion.bronze_rows(raw_events(spark, folder))


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    return medallion.bronze_products_rows(read_given(spark, folder, "product_catalog"))


def silver(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Silver events, or only the named silver columns (deduplicated on the full record either way)."""
    return medallion.silver_events(bronze(spark, folder), columns=list(columns) or None)


def gold(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Gold events, or only the named gold columns."""
    if not columns:
        return medallion.gold_events(silver(spark, folder), bronze_products(spark, folder))
    from_silver = [c for c in columns if c not in ("category", "price")]
    return medallion.gold_pairs(silver(spark, folder, "product_id", *from_silver), bronze_products(spark, folder),
                                columns=list(columns))


def purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows paired with products as gold pairs them, keeping event time and user."""
    s = silver(spark, folder, "product_id", "event_type", "event_ts", "user_id")
    return medallion.gold_pairs(s, bronze_products(spark, folder),
                                columns=["event_type", "event_ts", "user_id", "category", "price"])


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_given(spark, folder, "product_changes")


def forecast(spark: SparkSession, folder: str) -> DataFrame:
    return read_given(spark, folder, "daily_forecast")


# --------------------------------------------------------------------------- medallion
def silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store silver.events from the export records; return the stored table."""
    root = new_work_root(spark, "silver")
    create_layers(spark, LAYERS)
    return medallion.store_silver(spark, root, bronze(spark, folder), {"source": "raw_events"})


def gold_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver.events and bronze.products, then gold.events joined from the stored tables."""
    root = new_work_root(spark, "gold")
    create_layers(spark, LAYERS)
    t = medallion.tables(spark, root)
    stored_silver = medallion.store_silver(spark, root, bronze(spark, folder), {"source": "raw_events"})
    t["bronze.products"].replace(bronze_products(spark, folder), {"source": "product_catalog"})
    t["gold.events"].replace(medallion.gold_events(stored_silver, t["bronze.products"].read()),
                             {"source": "silver.events, bronze.products"})
    return t["gold.events"].read()


def inactive_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store all layers, then erase customers away for more than 90 days from every version of them."""
    root = new_work_root(spark, "erasure")
    medallion.store_layers(spark, root, bronze(spark, folder), bronze_products(spark, folder))
    return erasure.erase_inactive(spark, root)[0]


def unconditional_quote_repair(spark: SparkSession, folder: str) -> DataFrame:
    return medallion.unconditional_quote_repair(raw_events(spark, folder))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the records set aside for their payload as quarantine.payload and return them."""
    t = medallion.tables(spark, new_work_root(spark, "quarantine"))
    t["quarantine.payload"].replace(medallion.payload_quarantine(raw_events(spark, folder)))
    return t["quarantine.payload"].read()


def event_ts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the records set aside for their time as quarantine.event_ts and return them."""
    t = medallion.tables(spark, new_work_root(spark, "quarantine"))
    t["quarantine.event_ts"].replace(medallion.event_ts_quarantine(raw_events(spark, folder)))
    return t["quarantine.event_ts"].read()


def cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each export record's time text and the UTC timestamp it parses to (null when not ISO-8601)."""
    return raw_events(spark, folder).select("file_name", "event_id", "event_ts",
                                            parse_event_time("event_ts").alias("event_time"))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events(spark, folder).select("file_name", "event_id", trim_spaces("payload").alias("trimmed"))


def strip_outer_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events(spark, folder).select("file_name", "event_id", fn_strip("payload").alias("stripped"))


def collapse_doubled_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events(spark, folder).select("file_name", "event_id", fn_collapse("payload").alias("collapsed"))


def parse_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every export record's payload, repaired and parsed into the 13 typed payload columns."""
    return medallion.parsed_payloads(raw_events(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze records after time parsing and quote repair, each distinct record once."""
    return medallion.cleaned_records(bronze(spark, folder))


def scan_table_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze products as a versioned table and read its current version through SQL."""
    table = _products_table(spark, folder, "scan-sql")
    return spark.sql(f"SELECT * FROM `{table.layer}`.`{table.name}`")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store bronze products as a versioned table and read it back by name."""
    table = _products_table(spark, folder, "scan")
    return spark.read.table(f"`{table.layer}`.`{table.name}`")


# --------------------------------------------------------------------------- reports
def category_purchase_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_purchase_revenue(gold(spark, folder, "event_type", "category", "price"))


def funnel_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.funnel_by_category(gold(spark, folder, "event_type", "category"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.user_activity_summary(silver(spark, folder, "user_id", "event_type", "event_ts", "product_id"))


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_event_counts(silver(spark, folder, "event_ts", "event_type", "user_id"))


def hourly_traffic_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_traffic_by_source(silver(spark, folder, "event_ts", "traffic_source", "event_type"))


def device_os_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.device_os_mix(silver(spark, folder, "device", "os"))


def region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_revenue(gold(spark, folder, "region", "event_type", "price", "monthly_income_k"))


def top_products_by_views(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_by_views(silver(spark, folder, "product_id", "event_type"))


def top_users_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_users_by_purchases(silver(spark, folder, "user_id", "event_type"))


def sessionize_users(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sessionize_users(silver(spark, folder, *SESSION_COLUMNS))


def session_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.session_conversion_by_source(silver(spark, folder, *SESSION_COLUMNS))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cart_abandonment(silver(spark, folder, "user_id", "product_id", "event_ts", "event_type"))


def time_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_to_first_purchase(silver(spark, folder, "user_id", "event_ts", "event_type"))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.retention_cohorts(silver(spark, folder, "user_id", "event_ts"))


def coupon_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.coupon_conversion(gold(spark, folder, "active_coupons", "event_type"))


def nps_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.nps_by_region(silver(spark, folder, "region", "nps_score"))


def income_band_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.income_band_conversion(gold(spark, folder, "monthly_income_k", "event_type"))


def click_seconds_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.click_seconds_percentiles(silver(spark, folder, "event_type", "click_seconds"))


def support_nps_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.support_nps_correlation(gold(spark, folder, "category", "support_chats", "nps_score"))


def user_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.user_latest_profile(silver(spark, folder, *PROFILE_COLUMNS))


def purchases_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.purchases_by_weekday(silver(spark, folder, "event_ts", "event_type"))


def category_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_daily_revenue(purchase_pairs(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_purchase_rate(purchase_pairs(spark, folder))


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.session_length_distribution(silver(spark, folder, *SESSION_COLUMNS))


def purchase_attribution_by_source(spark: SparkSession, folder: str) -> DataFrame:
    events = silver(spark, folder, "user_id", "event_ts", "event_type", "traffic_source", "product_id")
    return journeys.purchase_attribution_by_source(events, bronze_products(spark, folder))


def products_also_viewed(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.products_also_viewed(silver(spark, folder, "user_id", "event_type", "product_id"))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.price_change_impact(silver(spark, folder, "product_id", "event_ts", "event_type"), changes(spark, folder))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_users_daily(silver(spark, folder, "event_ts", "user_id"))


def approx_click_seconds_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_click_seconds_quartiles(silver(spark, folder, "event_type", "click_seconds"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(silver(spark, folder, "product_id", "event_type"))


# --------------------------------------------------------------------------- quality
def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_quality_report(raw_events(spark, folder))


def product_catalog_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_catalog_issues(read_given(spark, folder, "product_catalog"))


def gold_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gold_join_losses(silver(spark, folder, "product_id"), bronze_products(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_duplicates(raw_events(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_event_report(raw_events(spark, folder))


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_variants(read_given(spark, folder, "product_catalog"))


# --------------------------------------------------------------------------- forecast profiles
def calendar_average_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.calendar_average(forecast(spark, folder), "forecast_date", "temp_max_f", "weekday")


def calendar_average_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.calendar_average(forecast(spark, folder), "forecast_date", "temp_max_f", "month")


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_stats(forecast(spark, folder), FORECAST_MEASURES, exact=True)


def summary_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_stats(forecast(spark, folder), FORECAST_MEASURES, exact=False)


def gold_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.summary_stats(gold(spark, folder, *GOLD_MEASURES), GOLD_MEASURES, exact=True)


def preview_limit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.preview(forecast(spark, folder), 100)


def preview_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.preview_ordered(forecast(spark, folder), ["city_code", "forecast_date"], 100)


# --------------------------------------------------------------------------- product versions
def _products_table(spark: SparkSession, folder: str, purpose: str) -> VersionedTable:
    """A fresh products table whose version 0 holds bronze products."""
    create_layers(spark, LAYERS)
    table = VersionedTable(spark, new_work_root(spark, purpose), "bronze", "products")
    table.replace(bronze_products(spark, folder), {"source": "product_catalog"})
    return table


def zero_price_accident(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "zero-price")
    products.zero_price(table, 0)
    return table.read()


def _accident_and_restore(spark: SparkSession, folder: str, purpose: str) -> VersionedTable:
    table = _products_table(spark, folder, purpose)
    products.zero_price(table, 0)
    table.restore(0)
    return table


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    table = _accident_and_restore(spark, folder, "history")
    return table.history().select("version", "operation", "restored_version")


def restore_version(spark: SparkSession, folder: str) -> DataFrame:
    table = _accident_and_restore(spark, folder, "restore")
    return spark.table(f"`{table.layer}`.`{table.name}`")


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "read-version")
    products.zero_price(table, 0)
    return table.read(0)


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "describe")
    products.zero_price(table, 0)
    return table.describe()


def diff_versions(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "diff")
    products.zero_price(table, 0)
    return products.diff_versions(table, 0, 1)


def diff_schema(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "diff-schema")
    products.zero_price(table, 0)
    return products.diff_schema_rows(table, 0, 1)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "merge")
    products.merge_changes(table, changes(spark, folder))
    return table.read()


def append_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    table = _products_table(spark, folder, "evolve")
    rows = changes(spark, folder).select("product_id", "product_name", "category", "price", "brand")
    table.append(rows, evolve=True, params={"source": "product_changes"})
    return table.read()


def product_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return products.change_validity(changes(spark, folder))


def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_price_drift(bronze_products(spark, folder), changes(spark, folder))


def price_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_at_event_time(silver(spark, folder, "event_id", "product_id", "event_ts"), changes(spark, folder))


# --------------------------------------------------------------------------- propensity
def propensity_features(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.training_set(gold(spark, folder), products=bronze_products(spark, folder))


def _stored_features(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The training set written once to the shared folder, so fitting and scoring reread it."""
    table = VersionedTable(spark, root, "gold", "propensity_features")
    table.replace(propensity.training_set(gold(spark, folder), products=bronze_products(spark, folder)))
    return table.read()


def propensity_train_score(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_root(spark, "propensity")
    scored = propensity.train_and_score(_stored_features(spark, folder, root), f"{root}/model")
    table = VersionedTable(spark, root, "gold", "propensity_scores")
    table.replace(scored)
    return table.read()


def propensity_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.evaluate(propensity_train_score(spark, folder))


def rf_hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_root(spark, "rf-search")
    return propensity.hyperparameter_search(_stored_features(spark, folder, root))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_root(spark, "importance")
    features = _stored_features(spark, folder, root)
    return propensity.feature_importance(propensity.fit(features.where(F.col("split") == "train")))


def user_propensity_ranking(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """All customers by propensity, from the model saved at `model_path` or, without one, a new fit."""
    if model_path:
        return propensity.user_ranking(PipelineModel.load(model_path), gold(spark, folder))
    root = new_work_root(spark, "ranking")
    features = _stored_features(spark, folder, root)
    model = propensity.fit(features.where(F.col("split") == "train"))
    return propensity.user_ranking(model, features)


def score_events(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Purchase propensity of every gold event in `folder`, from a saved model; nothing is fitted."""
    return propensity.score(PipelineModel.load(model_path), gold(spark, folder))
