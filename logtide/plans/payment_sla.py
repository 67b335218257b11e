"""Payment SLA: correlating the five payment-stage topics.

``stage_events`` holds five topics in process order: request (R),
validation (V), posting (P), send (S) and delivery (D).  From every request,
each later stage is matched in turn by payment key within a five-second
window of the anchor (see :mod:`logtide.operators.chain`).  A path joins
the five payloads with '/', writing ``NULL`` for a missing stage.  The
payment's last known path is the one with the greatest (R, V, P, S, D)
rec_ids, a missing stage ordered lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logtide.functions.labels import MISSING_STAGE, join_status_label
from logtide.operators.chain import Stage, chain_join
from logtide.operators.interval_join import interval_join
from logtide.operators.records import keyed_records
from logtide.sources.sinks import write_table
from logtide.sources.topics import read_table
from logtide.session import new_work_dir

WINDOW_SECONDS = 5.0
# The stage topics in process order, with the short name used in column names
# and the letter used in stage patterns.
STAGES = [
    ("pay.requested", "req", "R"),
    ("pay.validated", "val", "V"),
    ("pay.posted", "post", "P"),
    ("pay.sent", "send", "S"),
    ("pay.delivered", "deliv", "D"),
]
STAGE_TOPICS = [t for t, _, _ in STAGES]
REC_ID_COLS = [f"{p}_rec_id" for _, p, _ in STAGES]
PATH_COLS = ["pay_key", "path", *REC_ID_COLS]


def stage_records(events: DataFrame) -> DataFrame:
    """Distinct stage records with a payment key and a payload."""
    return keyed_records(events, ["pay_key"], required=["payload"])


def _stage(records: DataFrame, topic: str, prefix: str) -> DataFrame:
    return records.where(F.col("topic") == topic).select(
        F.col("pay_key").alias(f"{prefix}_key"),
        F.col("rec_id").alias(f"{prefix}_rec_id"),
        F.col("ts").alias(f"{prefix}_ts"),
        F.col("payload").alias(f"{prefix}_payload"))


def _path() -> Column:
    return join_status_label([F.col(f"{p}_payload") for _, p, _ in STAGES],
                             [MISSING_STAGE] * len(STAGES))


def stage_chain_of(events: DataFrame, within_seconds: float = WINDOW_SECONDS,
                   anchor: str = "moving") -> DataFrame:
    """Every settled path: one row per combination of matching stage records."""
    recs = stage_records(events)
    root = _stage(recs, STAGES[0][0], "req")
    stages = [Stage(_stage(recs, t, p), f"{p}_key", f"{p}_ts") for t, p, _ in STAGES[1:]]
    paths = chain_join(root, "req_key", "req_ts", stages, within_seconds, anchor)
    return paths.select(F.col("req_key").alias("pay_key"), _path().alias("path"), *REC_ID_COLS)


def last_path(paths: DataFrame) -> DataFrame:
    """Per payment, the path with the greatest (R, V, P, S, D) rec_ids."""
    best = F.max(F.struct(*REC_ID_COLS, "path")).alias("_best")
    return paths.groupBy("pay_key").agg(best).select(
        "pay_key", "_best.path", *[f"_best.{c}" for c in REC_ID_COLS])


def payment_sla_paths_of(events: DataFrame, within_seconds: float = WINDOW_SECONDS,
                         anchor: str = "moving") -> DataFrame:
    return last_path(stage_chain_of(events, within_seconds, anchor))


def stage_pattern(paths: DataFrame) -> Column:
    """'RVP--'-style pattern of the stages present in a path."""
    return F.concat(*[F.when(F.col(f"{p}_rec_id").isNotNull(), F.lit(letter))
                      .otherwise(F.lit("-")) for _, p, letter in STAGES])


def payment_sla_completeness_of(events: DataFrame,
                                within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    last = payment_sla_paths_of(events, within_seconds)
    return (last.groupBy(stage_pattern(last).alias("stage_pattern"))
            .agg(F.count(F.lit(1)).alias("payments")))


def request_validation_pairs_of(events: DataFrame,
                                within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    recs = stage_records(events)
    req = _stage(recs, "pay.requested", "req")
    val = _stage(recs, "pay.validated", "val")
    j = interval_join(req, val, "req_key", "val_key", "req_ts", "val_ts", within_seconds, "left")
    return j.select(F.col("req_key").alias("pay_key"), "req_rec_id", "req_ts",
                    "val_rec_id", "val_ts")


def eager_stage_feed_of(events: DataFrame, within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """The live output of the chained left joins, provisional rows included.

    Every row of one join is a left record of the next.  At each join a left
    row (emitted at ``emit_rec_id``) gives one row per matching stage record,
    emitted when the later of the two arrives, and, unless a matching stage
    record arrived before it, first a provisional row with that stage NULL.
    The anchor moves with every matched stage.  A path with m matched stages
    therefore appears with every subset of them that could have been seen.
    """
    recs = stage_records(events)
    rows = (_stage(recs, STAGES[0][0], "req")
            .withColumn("emit_rec_id", F.col("req_rec_id"))
            .withColumn("_anchor", F.col("req_ts")))
    done = ["req_rec_id"]
    for topic, p, _ in STAGES[1:]:
        st = _stage(recs, topic, p)
        j = interval_join(rows, st, "req_key", f"{p}_key", "_anchor", f"{p}_ts",
                          within_seconds, "left").drop(f"{p}_key")
        row_id = done + ["emit_rec_id"]
        w = Window.partitionBy(*row_id)
        rec, ts, payload = f"{p}_rec_id", f"{p}_ts", f"{p}_payload"
        j = (j.withColumn("_first", F.min(rec).over(w))
             .withColumn("_rank", F.row_number().over(w.orderBy(rec))))
        # One pass emits both kinds of row: each match, and (once per left row)
        # the provisional row when no match arrived before the left row.
        provisional_too = (F.col("_rank") == 1) & (F.col("_first") > F.col("emit_rec_id"))
        variants = (F.when(F.col(rec).isNull(), F.array(F.lit(False)))
                    .when(provisional_too, F.array(F.lit(True), F.lit(False)))
                    .otherwise(F.array(F.lit(True))))
        j = j.withColumn("_matched", F.explode(variants))
        matched = F.col("_matched")
        rows = (j.withColumn("emit_rec_id", F.when(matched, F.greatest("emit_rec_id", rec))
                             .otherwise(F.col("emit_rec_id")))
                .withColumn("_anchor", F.when(matched, F.greatest("_anchor", ts))
                            .otherwise(F.col("_anchor")))
                .withColumn(rec, F.when(matched, F.col(rec)))
                .withColumn(ts, F.when(matched, F.col(ts)))
                .withColumn(payload, F.when(matched, F.col(payload)))
                .drop("_first", "_rank", "_matched"))
        done.append(f"{p}_rec_id")
    return rows.select(F.col("req_key").alias("pay_key"), _path().alias("path"),
                       *REC_ID_COLS, "emit_rec_id")


def stage_topics_of(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) distinct records: valid ones name a known stage topic
    exactly and carry a payment key; NULL payloads are valid."""
    recs = events.dropDuplicates(["rec_id"])
    ok = F.col("topic").isin(STAGE_TOPICS) & F.col("pay_key").isNotNull()
    cols = ["topic", "rec_id", "ts", "pay_key", "payload"]
    return recs.where(ok).select(*cols), recs.where(~F.coalesce(ok, F.lit(False))).select(*cols)


def ingest_stage_topics(events: DataFrame, out_dir: str) -> str:
    """Writes one folder per stage topic under ``out_dir/topics`` and the
    invalid records under ``out_dir/quarantine``."""
    valid, invalid = stage_topics_of(events)
    write_table(valid, f"{out_dir}/topics", partition_by=["topic"])
    write_table(invalid, f"{out_dir}/quarantine")
    return f"{out_dir}/topics"


# ------------------------------------------------------- jobs on a folder

def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stage_events")


def payment_sla_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known path of each payment, moving anchor."""
    return payment_sla_paths_of(_events(spark, base_dir))


def payment_sla_root_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known path of each payment, every stage within the window of the request."""
    return payment_sla_paths_of(_events(spark, base_dir), anchor="root")


def stage_chain_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every settled path of the chained joins."""
    return stage_chain_of(_events(spark, base_dir))


def payment_sla_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments counted by the stage pattern of their last known path."""
    return payment_sla_completeness_of(_events(spark, base_dir))


def request_validation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with its validations within the window, or none."""
    return request_validation_pairs_of(_events(spark, base_dir))


def payment_sla_eager_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provisional and final path rows as the chained joins emit them live."""
    return eager_stage_feed_of(_events(spark, base_dir))


def stage_topics_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, de-duplicated stage records, written one folder per topic and read back."""
    out = ingest_stage_topics(_events(spark, base_dir), new_work_dir(spark, "stage-topics"))
    back = spark.read.parquet(out)
    return back.select("topic", "rec_id", "ts", "pay_key", "payload")


# ------------------------------------ SQL of the same results (DuckDB dialect)

_STAGES_SQL = """
WITH recs AS (SELECT DISTINCT rec_id, topic, ts, pay_key, payload FROM stage_events
              WHERE pay_key IS NOT NULL AND payload IS NOT NULL),
r AS (SELECT * FROM recs WHERE topic = 'pay.requested'),
v AS (SELECT * FROM recs WHERE topic = 'pay.validated'),
p AS (SELECT * FROM recs WHERE topic = 'pay.posted'),
s AS (SELECT * FROM recs WHERE topic = 'pay.sent'),
d AS (SELECT * FROM recs WHERE topic = 'pay.delivered')
"""


def _chain_sql(moving: bool) -> str:
    a1 = "r.ts"
    a2 = "greatest(r.ts, coalesce(v.ts, r.ts))" if moving else "r.ts"
    a3 = ("greatest(r.ts, coalesce(v.ts, r.ts), coalesce(p.ts, r.ts))" if moving else "r.ts")
    a4 = ("greatest(r.ts, coalesce(v.ts, r.ts), coalesce(p.ts, r.ts), coalesce(s.ts, r.ts))"
          if moving else "r.ts")
    return _STAGES_SQL + f"""
, chain AS (
  SELECT r.pay_key,
         r.payload || '/' || coalesce(v.payload, 'NULL') || '/' || coalesce(p.payload, 'NULL')
           || '/' || coalesce(s.payload, 'NULL') || '/' || coalesce(d.payload, 'NULL') AS path,
         r.rec_id AS req_rec_id, v.rec_id AS val_rec_id, p.rec_id AS post_rec_id,
         s.rec_id AS send_rec_id, d.rec_id AS deliv_rec_id
  FROM r
  LEFT JOIN v ON v.pay_key = r.pay_key AND abs(epoch_us(v.ts) - epoch_us({a1})) <= 5000000
  LEFT JOIN p ON p.pay_key = r.pay_key AND abs(epoch_us(p.ts) - epoch_us({a2})) <= 5000000
  LEFT JOIN s ON s.pay_key = r.pay_key AND abs(epoch_us(s.ts) - epoch_us({a3})) <= 5000000
  LEFT JOIN d ON d.pay_key = r.pay_key AND abs(epoch_us(d.ts) - epoch_us({a4})) <= 5000000),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pay_key ORDER BY
           req_rec_id DESC NULLS LAST, val_rec_id DESC NULLS LAST, post_rec_id DESC NULLS LAST,
           send_rec_id DESC NULLS LAST, deliv_rec_id DESC NULLS LAST) AS rn FROM chain)
         WHERE rn = 1)
"""


_COLS = "pay_key, path, req_rec_id, val_rec_id, post_rec_id, send_rec_id, deliv_rec_id"

STAGE_CHAIN_ALL_ROWS_SQL = _chain_sql(True) + f"SELECT {_COLS} FROM chain"
PAYMENT_SLA_PATHS_SQL = _chain_sql(True) + f"SELECT {_COLS} FROM best"
PAYMENT_SLA_ROOT_ANCHOR_SQL = _chain_sql(False) + f"SELECT {_COLS} FROM best"
PAYMENT_SLA_COMPLETENESS_SQL = _chain_sql(True) + """
SELECT CASE WHEN req_rec_id IS NULL THEN '-' ELSE 'R' END
    || CASE WHEN val_rec_id IS NULL THEN '-' ELSE 'V' END
    || CASE WHEN post_rec_id IS NULL THEN '-' ELSE 'P' END
    || CASE WHEN send_rec_id IS NULL THEN '-' ELSE 'S' END
    || CASE WHEN deliv_rec_id IS NULL THEN '-' ELSE 'D' END AS stage_pattern,
    count(*) AS payments
FROM best GROUP BY 1
"""

REQUEST_VALIDATION_PAIRS_SQL = _STAGES_SQL + """
SELECT r.pay_key, r.rec_id AS req_rec_id, r.ts AS req_ts, v.rec_id AS val_rec_id, v.ts AS val_ts
FROM r LEFT JOIN v ON v.pay_key = r.pay_key AND abs(epoch_us(v.ts) - epoch_us(r.ts)) <= 5000000
"""

STAGE_TOPICS_INGEST_SQL = """
SELECT DISTINCT topic, rec_id, ts, pay_key, payload FROM stage_events
WHERE topic IN ('pay.requested', 'pay.validated', 'pay.posted', 'pay.sent', 'pay.delivered')
  AND pay_key IS NOT NULL
"""


# ------------------------------------------------------------ stage hops

HOP_COLS = [f"{p}_hop_us" for _, p, _ in STAGES[1:]]


def payment_stage_hops_of(events: DataFrame, within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """For each payment's last known path (moving anchor), the signed time in
    microseconds from the anchor to each matched stage (NULL when missing):
    how close each hop came to the window."""
    recs = stage_records(events)
    root = _stage(recs, STAGES[0][0], "req")
    stages = [Stage(_stage(recs, t, p), f"{p}_key", f"{p}_ts") for t, p, _ in STAGES[1:]]
    paths = chain_join(root, "req_key", "req_ts", stages, within_seconds, "moving")
    anchor = F.unix_micros("req_ts")
    hops = []
    for _, p, _ in STAGES[1:]:
        t = F.unix_micros(f"{p}_ts")
        hops.append((t - anchor).alias(f"{p}_hop_us"))
        anchor = F.when(t.isNotNull(), F.greatest(anchor, t)).otherwise(anchor)
    rows = paths.select(F.col("req_key").alias("pay_key"), *REC_ID_COLS, *hops)
    best = F.max(F.struct(*REC_ID_COLS, *HOP_COLS)).alias("_best")
    last = rows.groupBy("pay_key").agg(best).select(
        "pay_key", *[f"_best.{c}" for c in REC_ID_COLS + HOP_COLS])
    return last.select("pay_key", stage_pattern(last).alias("stage_pattern"), *HOP_COLS)


def payment_stage_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment, how far each matched stage of its last path fell from its anchor."""
    return payment_stage_hops_of(_events(spark, base_dir))


PAYMENT_STAGE_HOPS_SQL = _STAGES_SQL + """
, chain AS (
  SELECT r.pay_key, r.rec_id AS req_rec_id, v.rec_id AS val_rec_id, p.rec_id AS post_rec_id,
         s.rec_id AS send_rec_id, d.rec_id AS deliv_rec_id,
         epoch_us(v.ts) - epoch_us(r.ts) AS val_hop_us,
         epoch_us(p.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts))) AS post_hop_us,
         epoch_us(s.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts), coalesce(p.ts, r.ts)))
           AS send_hop_us,
         epoch_us(d.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts), coalesce(p.ts, r.ts),
                                            coalesce(s.ts, r.ts))) AS deliv_hop_us
  FROM r
  LEFT JOIN v ON v.pay_key = r.pay_key AND abs(epoch_us(v.ts) - epoch_us(r.ts)) <= 5000000
  LEFT JOIN p ON p.pay_key = r.pay_key
    AND abs(epoch_us(p.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts)))) <= 5000000
  LEFT JOIN s ON s.pay_key = r.pay_key
    AND abs(epoch_us(s.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts),
                                               coalesce(p.ts, r.ts)))) <= 5000000
  LEFT JOIN d ON d.pay_key = r.pay_key
    AND abs(epoch_us(d.ts) - epoch_us(greatest(r.ts, coalesce(v.ts, r.ts), coalesce(p.ts, r.ts),
                                               coalesce(s.ts, r.ts)))) <= 5000000),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pay_key ORDER BY
           req_rec_id DESC NULLS LAST, val_rec_id DESC NULLS LAST, post_rec_id DESC NULLS LAST,
           send_rec_id DESC NULLS LAST, deliv_rec_id DESC NULLS LAST) AS rn FROM chain)
         WHERE rn = 1)
SELECT pay_key,
    'R' || CASE WHEN val_rec_id IS NULL THEN '-' ELSE 'V' END
        || CASE WHEN post_rec_id IS NULL THEN '-' ELSE 'P' END
        || CASE WHEN send_rec_id IS NULL THEN '-' ELSE 'S' END
        || CASE WHEN deliv_rec_id IS NULL THEN '-' ELSE 'D' END AS stage_pattern,
    val_hop_us, post_hop_us, send_hop_us, deliv_hop_us
FROM best
"""


def _eager_feed_sql() -> str:
    """SQL of :func:`eager_stage_feed_of`: one pair of CTEs per stage."""
    parts = [_STAGES_SQL, """
, p0 AS (SELECT row_number() OVER () AS rid, pay_key, payload AS req_payload,
                rec_id AS req_rec_id, rec_id AS emit_rec_id, epoch_us(ts) AS anchor_us FROM r)"""]
    carried = ["pay_key", "req_payload", "req_rec_id"]
    for i, (alias, p) in enumerate((("v", "val"), ("p", "post"), ("s", "send"), ("d", "deliv")),
                                   start=1):
        prev, cols = f"p{i - 1}", ", ".join(f"q.{c}" for c in carried)
        parts.append(f"""
, m{i} AS (SELECT q.*, x.rec_id AS x_rec_id, x.payload AS x_payload, epoch_us(x.ts) AS x_us
          FROM {prev} q JOIN {alias} x ON x.pay_key = q.pay_key
           AND abs(epoch_us(x.ts) - q.anchor_us) <= 5000000),
u{i} AS (
  SELECT {cols}, x_payload AS {p}_payload, x_rec_id AS {p}_rec_id,
         greatest(q.emit_rec_id, x_rec_id) AS emit_rec_id, greatest(q.anchor_us, x_us) AS anchor_us
  FROM m{i} q
  UNION ALL
  SELECT {cols}, NULL, NULL, q.emit_rec_id, q.anchor_us FROM {prev} q
  WHERE NOT EXISTS (SELECT 1 FROM m{i} m WHERE m.rid = q.rid AND m.x_rec_id < q.emit_rec_id)),
p{i} AS (SELECT row_number() OVER () AS rid, * FROM u{i})""")
        carried += [f"{p}_payload", f"{p}_rec_id"]
    parts.append("""
SELECT pay_key,
       req_payload || '/' || coalesce(val_payload, 'NULL') || '/' || coalesce(post_payload, 'NULL')
         || '/' || coalesce(send_payload, 'NULL') || '/' || coalesce(deliv_payload, 'NULL') AS path,
       req_rec_id, val_rec_id, post_rec_id, send_rec_id, deliv_rec_id, emit_rec_id
FROM p4
""")
    return "".join(parts)


PAYMENT_SLA_EAGER_FEED_SQL = _eager_feed_sql()


# --------------------------------------------------------- missed stages

def payment_sla_breaches_of(events: DataFrame, within_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Per payment and stage missing from its last known path: when the stage was
    due, and the first record of that stage after that time, if any."""
    recs = stage_records(events)
    root = _stage(recs, STAGES[0][0], "req")
    stages = [Stage(_stage(recs, t, p), f"{p}_key", f"{p}_ts") for t, p, _ in STAGES[1:]]
    paths = chain_join(root, "req_key", "req_ts", stages, within_seconds, "moving")
    times = [f"{p}_ts" for _, p, _ in STAGES]
    best = F.max(F.struct(*REC_ID_COLS, *times)).alias("best")
    last = paths.groupBy(F.col("req_key").alias("pay_key")).agg(best).select("pay_key", "best.*")
    window = F.make_dt_interval(secs=F.lit(within_seconds))
    missing = []
    latest = F.col("req_ts")
    for topic, p, _ in STAGES[1:]:
        missing.append(F.when(F.col(f"{p}_rec_id").isNull(),
                              F.struct(F.lit(topic).alias("stage"), (latest + window).alias("due_at"))))
        latest = F.greatest(latest, F.col(f"{p}_ts"))
    due = last.select("pay_key", F.explode(F.array_compact(F.array(*missing))).alias("m")).select("pay_key", "m.*")
    came = recs.select(F.col("pay_key").alias("key"), F.col("topic"), F.col("ts"))
    late = (F.col("pay_key") == F.col("key")) & (F.col("stage") == F.col("topic")) & (F.col("ts") > F.col("due_at"))
    return due.join(came, late, "left").groupBy("pay_key", "stage", "due_at").agg(F.min("ts").alias("late_ts"))


def payment_sla_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage a payment missed within its window, to chase late and lost payments."""
    return payment_sla_breaches_of(_events(spark, base_dir))


PAYMENT_SLA_BREACHES_SQL = f"""
WITH paths AS ({PAYMENT_SLA_PATHS_SQL}),
recs AS (SELECT DISTINCT rec_id, topic, ts, pay_key FROM stage_events
         WHERE pay_key IS NOT NULL AND payload IS NOT NULL),
t AS (SELECT q.pay_key, r.ts AS t0, v.ts AS t1, p.ts AS t2, s.ts AS t3, d.ts AS t4 FROM paths q
      JOIN recs r ON r.rec_id = req_rec_id AND r.topic = 'pay.requested'
      LEFT JOIN recs v ON v.rec_id = val_rec_id AND v.topic = 'pay.validated'
      LEFT JOIN recs p ON p.rec_id = post_rec_id AND p.topic = 'pay.posted'
      LEFT JOIN recs s ON s.rec_id = send_rec_id AND s.topic = 'pay.sent'
      LEFT JOIN recs d ON d.rec_id = deliv_rec_id AND d.topic = 'pay.delivered'),
due AS (SELECT pay_key, 'pay.validated' AS stage, t0 AS latest FROM t WHERE t1 IS NULL
        UNION ALL SELECT pay_key, 'pay.posted', greatest(t0, t1) FROM t WHERE t2 IS NULL
        UNION ALL SELECT pay_key, 'pay.sent', greatest(t0, t1, t2) FROM t WHERE t3 IS NULL
        UNION ALL SELECT pay_key, 'pay.delivered', greatest(t0, t1, t2, t3) FROM t WHERE t4 IS NULL)
SELECT pay_key, stage, latest + INTERVAL 5 SECOND AS due_at,
       (SELECT min(ts) FROM recs WHERE recs.pay_key = due.pay_key AND topic = stage
        AND ts > latest + INTERVAL 5 SECOND) AS late_ts
FROM due
"""


# ------------------------------------------------------------ stage order

def payment_stage_faults_of(events: DataFrame) -> DataFrame:
    """Payments that repeated a stage, skipped one or reached one too early.

    One row per fault: ``repeated`` (two or more records of the stage), ``early`` (the
    stage's first time is before that of an earlier stage) or ``skipped`` (no record of it,
    but one of a later stage).  Each payment is summed up before the shuffle, so one with
    very many records does not gather in one task.
    """
    records = (events.where(F.col("pay_key").isNotNull() & F.col("topic").isin(STAGE_TOPICS))
               .select("rec_id", "topic", "ts", "pay_key").distinct())
    per_payment = records.groupBy("pay_key").agg(*[
        made for i, topic in enumerate(STAGE_TOPICS) for made in (
            F.count_if(F.col("topic") == topic).alias(f"n{i}"),
            F.min(F.when(F.col("topic") == topic, F.col("ts"))).alias(f"t{i}"))])
    faults = []
    for i, topic in enumerate(STAGE_TOPICS):
        times = [F.col(f"t{j}") for j in range(i)]
        later = [F.col(f"n{j}") > 0 for j in range(i + 1, len(STAGE_TOPICS))]
        found = {"repeated": F.col(f"n{i}") > 1}
        if times:
            found["early"] = F.col(f"t{i}") < (F.greatest(*times) if i > 1 else times[0])
        if later:
            found["skipped"] = (F.col(f"n{i}") == 0) & F.greatest(*later, F.lit(False))
        faults += [F.when(held, F.struct(F.lit(topic).alias("stage"), F.lit(fault).alias("fault")))
                   for fault, held in found.items()]
    return per_payment.select("pay_key", F.explode(F.array_compact(F.array(*faults))).alias("_f")).select("pay_key", "_f.*")


def payment_stage_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage that a payment repeated, skipped or reached out of order."""
    return payment_stage_faults_of(_events(spark, base_dir))


PAYMENT_STAGE_FAULTS_SQL = """
WITH stages AS (SELECT * FROM (VALUES (0, 'pay.requested'), (1, 'pay.validated'), (2, 'pay.posted'),
                                      (3, 'pay.sent'), (4, 'pay.delivered')) t(stage, topic)),
s AS (SELECT pay_key, stage, topic, count(DISTINCT rec_id) AS n, min(ts) AS ts
      FROM stage_events JOIN stages USING (topic) WHERE pay_key IS NOT NULL GROUP BY ALL)
SELECT pay_key, topic AS stage, 'repeated' AS fault FROM s WHERE n > 1
UNION ALL
SELECT pay_key, topic, 'early' FROM s
WHERE EXISTS (SELECT 1 FROM s e WHERE e.pay_key = s.pay_key AND e.stage < s.stage AND e.ts > s.ts)
UNION ALL
SELECT p.pay_key, t.topic, 'skipped' FROM (SELECT pay_key, max(stage) AS last FROM s GROUP BY 1) p
JOIN stages t ON t.stage < p.last
WHERE NOT EXISTS (SELECT 1 FROM s e WHERE e.pay_key = p.pay_key AND e.stage = t.stage)
"""
