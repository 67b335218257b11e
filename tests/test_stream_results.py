"""Final results of the streaming jobs equal the SQL statements of them."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from logtide.streaming import joins, records, results_sql, topics
from logtide.streaming import regions as region_streams
from logtide.streaming import words as word_streams
from tests.helpers import rows_of, sql_rows

CASES = [
    (topics.impressions_stream_scan, results_sql.IMPRESSIONS_STREAM_SCAN_SQL),
    (topics.impressions_dedup_stream, results_sql.IMPRESSIONS_DEDUP_STREAM_SQL),
    (topics.topic_backfill_typed, results_sql.TOPIC_BACKFILL_TYPED_SQL),
    (word_streams.running_word_count_stream, results_sql.RUNNING_WORD_COUNT_STREAM_SQL),
    (word_streams.word_totals_stream, results_sql.WORD_TOTALS_STREAM_SQL),
    (region_streams.user_region_changelog_stream, results_sql.USER_REGION_CHANGELOG_STREAM_SQL),
    (region_streams.region_count_changelog_stream,
     results_sql.REGION_COUNT_CHANGELOG_STREAM_SQL),
    (region_streams.large_regions_stream, results_sql.LARGE_REGIONS_STREAM_SQL),
    (region_streams.user_region_table_stream, results_sql.USER_REGION_TABLE_STREAM_SQL),
    (records.order_enrichment_stream, results_sql.ORDER_ENRICHMENT_STREAM_SQL),
    (joins.ad_status_stream, results_sql.AD_STATUS_STREAM_SQL),
    (joins.ad_status_settled_stream, results_sql.AD_STATUS_SETTLED_STREAM_SQL),
    (joins.payment_sla_stream, results_sql.PAYMENT_SLA_STREAM_SQL),
]


@pytest.fixture(scope="module")
def duck_tiny(sf_tiny):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(sf_tiny, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_stream_result_matches_sql(spark, sf_tiny, duck_tiny, job, sql):
    got = job(spark, sf_tiny)
    assert rows_of(got) == sql_rows(duck_tiny, sql, got.columns)
