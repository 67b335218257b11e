"""Job registry and command line: run a job over a table folder and write its result.

    python -m logtide <job> <table_folder> <output_folder> [<work_folder>]

writes the job's result as a Parquet table.  Streaming jobs process what is
available, and the result written is the table read back from their sinks.
They keep their progress in the work folder and go on from it in the next run;
without one, they start anew under ``spark.checkpoint.dir``.  With one, the
joins hold unmatched rows back until later records show that nothing can match.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtide.plans import ads, payment_records, payment_sla, regions, shoppers, words
from logtide.streaming import deadlines, joins, order_values, records, topics
from logtide.streaming import regions as regions_stream
from logtide.streaming import shoppers as shoppers_stream
from logtide.streaming import words as words_stream
from logtide.streaming.runner import WORK_FOLDER

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f for f in [
        regions.large_regions, regions.large_regions_feed, regions.latest_user_region,
        regions.user_region_changelog, regions.region_user_counts,
        regions.region_count_changelog, regions.region_count_filter_changelog,
        regions.rekey_user_to_region, regions.coalesced_region_updates, regions.user_region_history,
        ads.ad_status_feed, ads.ad_status_settled, ads.ad_status_latest, ads.ad_click_rates,
        ads.impression_click_outer_pairs, ads.impression_click_left_pairs,
        payment_sla.payment_sla_paths, payment_sla.payment_sla_root_anchor,
        payment_sla.stage_chain_all_rows, payment_sla.payment_sla_completeness,
        payment_sla.payment_stage_hops, payment_sla.payment_sla_eager_feed, payment_sla.request_validation_pairs,
        payment_sla.stage_topics_ingest, payment_sla.payment_sla_breaches,
        payment_sla.payment_stage_faults,
        words.running_word_count, words.running_word_count_per_partition, words.word_totals,
        words.fanout_case_copies, words.word_records_to_raw,
        shoppers.order_enrichment, shoppers.order_enrichment_as_of, shoppers.shopper_key_lookup, shoppers.shopper_current_table,
        shoppers.shopper_profile_changes, shoppers.shoppers_per_city,
        shoppers.city_count_changelog, shoppers.busiest_shopper_profiles,
        payment_records.payment_json_export, payment_records.payment_json_ingest,
        payment_records.payment_publish_readback, payment_records.raw_records_typed,
        payment_records.key_routed_write, payment_records.payment_reconciliation,
        topics.impressions_stream_scan, topics.impressions_dedup_stream,
        topics.topic_backfill_typed,
        words_stream.running_word_count_stream, words_stream.word_totals_stream,
        words_stream.fanout_case_stream,
        regions_stream.user_region_changelog_stream,
        regions_stream.region_count_changelog_stream, regions_stream.large_regions_stream,
        regions_stream.user_region_table_stream,
        regions_stream.coalesced_region_updates_stream,
        records.payment_json_ingest_stream, records.order_enrichment_stream,
        joins.ad_status_stream, joins.ad_status_settled_stream, joins.payment_sla_stream,
        shoppers_stream.order_enrichment_as_of_stream, deadlines.payment_timeout_alerts,
        order_values.live_order_value_by_city,
    ]
}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) not in (3, 4) or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    from logtide.session import build_session
    name, base_dir, out_dir, *work = argv
    spark = build_session(app_name=f"logtide-{name}")
    if work:
        spark.conf.set(WORK_FOLDER, work[0])
    try:
        JOBS[name](spark, base_dir).write.mode("overwrite").parquet(out_dir)
    finally:
        spark.conf.unset(WORK_FOLDER)
    return 0
