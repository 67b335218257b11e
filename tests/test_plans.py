"""Physical plans of the batch jobs: no Python evaluation, no Cartesian
products or nested-loop joins, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from logtide.plans import ads, payment_records, payment_sla, regions, shoppers, words

BATCH_JOBS = [
    regions.large_regions, regions.region_count_changelog, regions.coalesced_region_updates,
    regions.user_region_changelog, ads.ad_status_settled, ads.impression_click_left_pairs,
    payment_sla.payment_sla_paths, payment_sla.payment_sla_root_anchor,
    payment_sla.payment_sla_eager_feed, payment_sla.request_validation_pairs,
    words.running_word_count, words.running_word_count_per_partition, words.word_totals,
    words.word_records_to_raw, shoppers.order_enrichment, shoppers.shopper_key_lookup,
    shoppers.shopper_profile_changes, payment_records.payment_json_ingest,
    payment_records.payment_json_export, payment_records.raw_records_typed,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_stays_in_the_jvm(spark, sf_tiny, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_key_filter_reaches_the_scan(spark, sf_tiny):
    plan = regions.large_regions(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(user_name)" in plan
    feed = words.word_totals(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(word)" in feed and "src_part" not in feed.split("ReadSchema")[1].split("\n")[0]


def test_hot_keys_are_split_by_range(spark, sf_tiny):
    plan = words.running_word_count(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    window_specs = [line for line in plan.splitlines() if "windowspecdefinition(word" in line]
    assert window_specs and all("_scan_bucket" in line for line in window_specs)


def test_interval_join_keys_carry_the_time_bucket(spark, sf_tiny):
    plan = ads.impression_click_left_pairs(spark, sf_tiny)._jdf.queryExecution() \
        .executedPlan().toString()
    join_lines = [line for line in plan.splitlines() if "Join" in line and "imp_ad_key" in line]
    assert join_lines and all("_ij_lbucket" in line for line in join_lines)
