"""Every job that has a SQL statement of its result returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from logtide.plans import ads, payment_records, payment_sla, regions, shoppers, words
from tests.helpers import rows_of, sql_rows

CASES = [
    (regions.large_regions, regions.LARGE_REGIONS_SQL),
    (regions.large_regions_feed, regions.LARGE_REGIONS_FEED_SQL),
    (regions.latest_user_region, regions.LATEST_USER_REGION_SQL),
    (regions.user_region_changelog, regions.USER_REGION_CHANGELOG_SQL),
    (regions.region_user_counts, regions.REGION_USER_COUNTS_SQL),
    (regions.region_count_changelog, regions.REGION_COUNT_CHANGELOG_SQL),
    (regions.region_count_filter_changelog, regions.REGION_COUNT_FILTER_CHANGELOG_SQL),
    (regions.rekey_user_to_region, regions.REKEY_USER_TO_REGION_SQL),
    (regions.coalesced_region_updates, regions.COALESCED_REGION_UPDATES_SQL),
    (regions.user_region_history, regions.USER_REGION_HISTORY_SQL),
    (ads.ad_status_feed, ads.AD_STATUS_FEED_SQL),
    (ads.ad_status_settled, ads.AD_STATUS_SETTLED_SQL),
    (ads.ad_click_rates, ads.AD_CLICK_RATES_SQL),
    (ads.ad_status_latest, ads.AD_STATUS_LATEST_SQL),
    (ads.impression_click_outer_pairs, ads.IMPRESSION_CLICK_OUTER_PAIRS_SQL),
    (ads.impression_click_left_pairs, ads.IMPRESSION_CLICK_LEFT_PAIRS_SQL),
    (payment_sla.payment_sla_paths, payment_sla.PAYMENT_SLA_PATHS_SQL),
    (payment_sla.payment_sla_root_anchor, payment_sla.PAYMENT_SLA_ROOT_ANCHOR_SQL),
    (payment_sla.stage_chain_all_rows, payment_sla.STAGE_CHAIN_ALL_ROWS_SQL),
    (payment_sla.payment_sla_completeness, payment_sla.PAYMENT_SLA_COMPLETENESS_SQL),
    (payment_sla.payment_sla_breaches, payment_sla.PAYMENT_SLA_BREACHES_SQL),
    (payment_sla.payment_stage_faults, payment_sla.PAYMENT_STAGE_FAULTS_SQL),
    (payment_sla.payment_stage_hops, payment_sla.PAYMENT_STAGE_HOPS_SQL),
    (payment_sla.payment_sla_eager_feed, payment_sla.PAYMENT_SLA_EAGER_FEED_SQL),
    (payment_sla.request_validation_pairs, payment_sla.REQUEST_VALIDATION_PAIRS_SQL),
    (payment_sla.stage_topics_ingest, payment_sla.STAGE_TOPICS_INGEST_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.running_word_count_per_partition, words.RUNNING_WORD_COUNT_PER_PARTITION_SQL),
    (words.word_totals, words.WORD_TOTALS_SQL),
    (shoppers.order_enrichment, shoppers.ORDER_ENRICHMENT_SQL),
    (shoppers.order_enrichment_as_of, shoppers.ORDER_ENRICHMENT_AS_OF_SQL),
    (shoppers.shopper_key_lookup, shoppers.SHOPPER_KEY_LOOKUP_SQL),
    (shoppers.busiest_shopper_profiles, shoppers.BUSIEST_SHOPPER_PROFILES_SQL),
    (shoppers.shopper_current_table, shoppers.SHOPPER_CURRENT_TABLE_SQL),
    (shoppers.shopper_profile_changes, shoppers.SHOPPER_PROFILE_CHANGES_SQL),
    (shoppers.shoppers_per_city, shoppers.SHOPPERS_PER_CITY_SQL),
    (shoppers.city_count_changelog, shoppers.CITY_COUNT_CHANGELOG_SQL),
    (payment_records.key_routed_write, payment_records.KEY_ROUTED_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf_small, duck_small, job, sql):
    got = job(spark, sf_small)
    assert rows_of(got) == sql_rows(duck_small, sql, got.columns)
