"""Command line: run one job over a folder of tables and write its result.

    python -m shopsignal customer_features --data /lake/shop --output /lake/out/features
    python -m shopsignal --list

The result is written as Parquet (or headered CSV with ``--format csv``),
replacing earlier output. Jobs that need a reporting date use the export's
end date unless the job takes ``as_of`` and ``--as-of`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopsignal.plans import (
    accounts,
    audit,
    behaviour,
    buyers,
    churn,
    demand,
    exploration,
    export,
    features,
    forecast,
    journeys,
    lifetime,
    pseudonyms,
    quality,
    sales,
    segments,
)

JOBS = {
    "customer_features": features.customer_features,
    "customer_features_legacy": features.customer_features_legacy,
    "churn_labels": features.churn_labels,
    "purchase_features": features.purchase_rollup,
    "session_features": features.session_rollup,
    "feature_preview": features.feature_preview,
    "transaction_audit": audit.transaction_audit,
    "clean_transactions": audit.clean_transactions,
    "clean_customers": audit.clean_customers,
    "table_shapes": audit.table_shapes,
    "null_profile": audit.null_profile,
    "key_format_check": audit.key_format_check,
    "orphan_activity_check": audit.orphan_activity_check,
    "interaction_type_counts": audit.interaction_type_counts,
    "conflicting_transaction_ids": audit.conflicting_transaction_ids,
    "latest_transaction_versions": audit.latest_transaction_versions,
    "email_name_check": audit.email_name_check,
    "line_total_check": audit.line_total_check,
    "bounce_flag_check": audit.bounce_flag_check,
    "payment_mix": exploration.payment_mix,
    "payment_mix_raw": exploration.payment_mix_raw,
    "transactions_with_country": exploration.transactions_with_country,
    "churn_rate": exploration.churn_rate,
    "churn_rate_by_tier": exploration.churn_rate_by_tier,
    "churn_target_correlations": exploration.churn_target_correlations,
    "customers_per_country": exploration.customers_per_country,
    "reengagement_stage": exploration.reengagement_stage,
    "upgrade_candidates": exploration.upgrade_candidates,
    "never_purchased_shoppers": exploration.never_purchased_shoppers,
    "monthly_sales_trend": exploration.monthly_sales_trend,
    "column_kinds": exploration.column_kinds,
    "approx_distinct_buyers_by_country": exploration.approx_distinct_buyers_by_country,
    "approx_median_age": exploration.approx_median_age,
    "approx_session_duration_quantiles": exploration.approx_session_duration_quantiles,
    "customer_value_segments": segments.customer_value_segments,
    "product_funnel": segments.product_funnel,
    "journey_patterns": journeys.journey_patterns,
    "interaction_visits": journeys.interaction_visits,
    "shopper_lifetime_value": lifetime.shopper_lifetime_value,
    "buyer_sketch_store": buyers.buyer_sketch_store,
    "duplicate_shopper_accounts": accounts.duplicate_shopper_accounts,
    "demand_changepoints": demand.demand_changepoints,
    "category_demand_forecast": demand.category_demand_forecast,
    "sales_cube": sales.sales_cube,
    "stratified_split": churn.stratified_split,
    "class_weights": churn.class_weights,
    "numeric_scaling_stats": churn.numeric_scaling_stats,
    "design_matrix_layout": churn.design_matrix_layout,
    "design_matrix": churn.design_matrix,
    "open_carts": behaviour.open_carts,
    "product_affinity": behaviour.product_affinity,
    "visit_attribution": behaviour.visit_attribution,
    "cohort_retention": behaviour.cohort_retention,
    "repurchase_curve": behaviour.repurchase_curve,
    "reengagement_trigger_log": behaviour.reengagement_trigger_log,
    "product_recommendations": behaviour.product_recommendations,
    "churn_forecast": forecast.churn_forecast,
    "return_risk": forecast.return_risk,
    "pseudonymized_export": pseudonyms.pseudonymized_export,
    "features_from_exports": features.features_from_exports,
    "train_churn_boosted": churn.train_churn_boosted,
    "train_churn_logistic": churn.train_churn_logistic,
    "churn_roc_auc": churn.churn_roc_auc,
    "churn_classification_report": churn.churn_classification_report,
    "churn_confusion_matrix": churn.churn_confusion_matrix,
    "churn_feature_importance": churn.churn_feature_importance,
    "churn_scores": churn.churn_scores,
    "model_persistence_roundtrip": churn.model_persistence_roundtrip,
    "sample_transactions": quality.sample_transactions,
    "weighted_resample": quality.weighted_resample,
    "uniform_bootstrap": quality.uniform_bootstrap,
    "inject_nulls": quality.inject_nulls,
    "inject_duplicates": quality.inject_duplicates,
    "inject_sign_flips": quality.inject_sign_flips,
    "inject_future_dates": quality.inject_future_dates,
    "inject_outliers": quality.inject_outliers,
    "fault_injection_roundtrip": quality.fault_injection_roundtrip,
    "export_customer_documents": export.export_customer_documents,
    "export_transaction_documents": export.export_transaction_documents,
    "search_index_bulk_load": export.search_index_bulk_load,
    "csv_ingest_roundtrip": export.csv_ingest_roundtrip,
    "feature_csv_export": export.feature_csv_export,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopsignal", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--as-of", dest="as_of", help="reporting date for jobs that take one")
    parser.add_argument("--master", default=None, help="Spark master; default: the cluster's setting")
    args = parser.parse_args(argv)

    if args.list:
        for name, job in JOBS.items():
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or args.job not in JOBS or not args.data or not args.output:
        parser.error("give a known job, --data and --output (see --list)")

    from shopsignal.session import build_session, sizing_conf, stored_bytes
    from shopsignal.sources.csv_io import write_csv

    spark = build_session(args.master) if args.master else build_session_from_cluster()
    for key, value in sizing_conf(stored_bytes(spark, args.data), spark.sparkContext.defaultParallelism).items():
        spark.conf.set(key, value)
    job = JOBS[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.data, **kwargs)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


def build_session_from_cluster():
    """A session that takes its master and settings from spark-submit or the environment."""
    from pyspark.sql import SparkSession

    from shopsignal.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("shopsignal")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
