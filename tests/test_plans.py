"""Physical-plan checks: filters reach the scans, scans read only needed columns, joins reuse partitioning."""

from __future__ import annotations

import re

import pytest

from shopsignal.plans import audit, exploration, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_feature_plan_pushes_filters_and_prunes_columns(spark, small_dir, no_broadcast):
    plan = _plan(features.build_customer_features(*features.read_inputs(spark, small_dir), features.EXPORT_AS_OF))
    purchases_scan = next(l for l in plan.splitlines() if "FileScan parquet" in l and "purchases.parquet" in l)
    assert "GreaterThan(quantity,0)" in purchases_scan
    sessions_scan = next(l for l in plan.splitlines() if "FileScan parquet" in l and "browse_sessions.parquet" in l)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", sessions_scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["bounced", "customer_id", "duration_minutes", "pages_viewed"]
    # Shoppers are shuffled once; both roll-ups arrive partitioned by customer, so the joins add no exchange.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert sum(1 for e in exchanges if re.fullmatch(r"customer_id#\d+, \d+", e)) == 3
    assert plan.count("SortMergeJoin") == 2


def test_payment_mix_aggregates_before_the_join(spark, small_dir, no_broadcast):
    plan = _plan(exploration.payment_mix(spark, small_dir))
    join_at = plan.index("SortMergeJoin")
    below = plan[join_at:]
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+, payment_method#\d+\]", below)


def test_hot_customer_goes_through_a_broadcast(spark, small_dir):
    plan = _plan(exploration.transactions_with_country(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "Union" in plan


def test_key_check_scans_each_table_once(spark, small_dir):
    assert _plan(audit.key_format_check(spark, small_dir)).count("FileScan parquet") == len(audit.KEY_COLUMNS)


def test_only_repeated_ids_are_compared_column_by_column(spark, small_dir, no_broadcast):
    plan = _plan(audit.conflicting_transaction_ids(spark, small_dir))
    assert plan.index("SortAggregate") < plan.index("SortMergeJoin") and "SortAggregate" not in plan[plan.index("SortMergeJoin") :]
