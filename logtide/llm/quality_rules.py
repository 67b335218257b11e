"""Rule-based quality filtering with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a new policy version, or the effect of taking a
rule out of one, is read from the ledger without touching the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .line_dedup import SPACE

_GAP = r"[\x20\x09-\x0D]+"

#: Rule names in bit order, each with the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "shouting": "n_exclaimed > n_words",
}

#: Policy versions: the rules that reject a document.  Versions are never edited, only added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "short_words", "long_words"),
    "v2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each text; see :func:`rule_ledger` for their meaning."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    parts = docs.select(
        "doc_id",
        F.regexp_replace(text, r"[^#*$%&|<>!]+", "").alias("marks"),
        lines.alias("lines"),
        F.array_remove(F.split(text, _GAP, -1), "").alias("words"),
    )
    hashed = parts.select(
        "doc_id",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.replace("marks", F.lit("!"), F.lit(""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("marks", r"[^!]+", "")).cast("long").alias("n_exclaimed"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [c for c in hashed.columns if c != "hashes"]
    # Sorting windows by fingerprint and position brings equal ones together, in text order.
    placed = F.sort_array(F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("window"), i.alias("at"))))
    ordered = hashed.select(*kept, placed.alias("placed"))
    following = F.slice("placed", F.lit(2), F.greatest(F.size("placed"), F.lit(1)))

    def repeated(pick) -> Column:
        return F.array_compact(F.zip_with("placed", following, lambda a, b: F.when(
            a["window"] == b["window"], pick(a, b)["at"])))

    starts = ordered.select(*kept, F.sort_array(F.array_union(
        repeated(lambda a, b: a), repeated(lambda a, b: b))).alias("starts"))
    # Windows that overlap cover their common words once.
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(1))),
                   lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
        F.expr("0L"), lambda total, x: total + x)
    return starts.select(*kept, covered.alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and ``failed``, one bit per failed rule.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs without ASCII white space.  ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_exclaimed`` the
    exclamation marks, ``n_lines`` the lines with a word, ``n_dup_lines``
    those equal to an earlier line, and ``n_repeat_words`` the words inside
    three-word windows that occur twice or more in the text.  A null text
    counts as empty and fails ``few_words``.  Rows are judged one by one, so
    repeated rows give repeated results.
    """
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
                for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measure(docs).withColumn("failed", bits.cast("long"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those it alone rejects.

    Documents are first counted per combination of failed rules, at most two to
    the number of rules, whatever the size of the ledger.
    """
    counts = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
              .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"))
    )


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, the base verdict and the current policy's verdict of every document."""
    ledger = rule_ledger(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return apply_policy(ledger, "v2").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed")
