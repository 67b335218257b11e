"""SQL of the final results of the streaming jobs (DuckDB dialect).

A streaming job's final result equals a batch job's result, over the records
that are not late where the job drops late records; the statements below say
so in SQL over views named after the tables.
"""

from __future__ import annotations

from logtide.plans import ads, payment_sla, regions, shoppers, words


def _late_filtered(sql: str, tables: list[str]) -> str:
    """``sql`` over the tables with late records removed (24-hour rule)."""
    union = " UNION ALL ".join(
        f"SELECT DISTINCT rec_id, ts, '{t}' AS src FROM {t}" for t in tables)
    ctes = [f"""all_recs AS ({union}),
late_recs AS (SELECT rec_id, src FROM (
    SELECT rec_id, src, ts < max(ts) OVER (ORDER BY rec_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOURS AS late
    FROM all_recs) WHERE late)"""]
    for t in tables:
        ctes.append(f"""{t}_kept AS (SELECT * FROM {t} x WHERE NOT EXISTS (
    SELECT 1 FROM late_recs l WHERE l.src = '{t}' AND l.rec_id = x.rec_id))""")
    body = sql.strip()
    if not body.upper().startswith("WITH"):
        raise ValueError("expected a WITH statement")
    body = body[4:]
    for t in tables:
        body = body.replace(f"FROM {t}\n", f"FROM {t}_kept\n").replace(
            f"FROM {t} ", f"FROM {t}_kept ")
    return "WITH " + ",\n".join(ctes) + ",\n" + body


IMPRESSIONS_STREAM_SCAN_SQL = "SELECT rec_id, ts, ad_key, status FROM impressions"
IMPRESSIONS_DEDUP_STREAM_SQL = "SELECT DISTINCT rec_id, ts, ad_key, status FROM impressions"
TOPIC_BACKFILL_TYPED_SQL = ("SELECT rec_id, topic_part, ts, rec_key, rec_value "
                            "FROM payment_records")
RUNNING_WORD_COUNT_STREAM_SQL = words.RUNNING_WORD_COUNT_SQL
WORD_TOTALS_STREAM_SQL = words.WORD_TOTALS_SQL
USER_REGION_CHANGELOG_STREAM_SQL = regions.USER_REGION_CHANGELOG_SQL
USER_REGION_TABLE_STREAM_SQL = regions.LATEST_USER_REGION_SQL
REGION_COUNT_CHANGELOG_STREAM_SQL = regions._CHANGES_SQL + """
SELECT region, CAST(arg_max(user_count, rec_id) AS BIGINT) AS user_count FROM steps GROUP BY region
"""
LARGE_REGIONS_STREAM_SQL = regions._CHANGES_SQL + """
SELECT region, CAST(CASE WHEN arg_max(user_count, rec_id) >= 2
                         THEN arg_max(user_count, rec_id) END AS BIGINT) AS user_count
FROM steps GROUP BY region
"""
ORDER_ENRICHMENT_STREAM_SQL = shoppers.ORDER_ENRICHMENT_SQL
AD_STATUS_SETTLED_STREAM_SQL = _late_filtered(ads.AD_STATUS_SETTLED_SQL,
                                              ["impressions", "clickthroughs"])
AD_STATUS_STREAM_SQL = _late_filtered(ads.AD_STATUS_FEED_SQL, ["impressions", "clickthroughs"])
PAYMENT_SLA_STREAM_SQL = _late_filtered(payment_sla.PAYMENT_SLA_PATHS_SQL, ["stage_events"])
