"""Quality rules for texts as a short-circuit cascade of SQL expressions.

All measures are built-in functions, evaluated row by row without a
shuffle.  A text is rejected by the first rule that it breaks, and later
rules are then not evaluated.  Which rule comes first is decided on a
sample: the more rows it rejects for the time it takes, the earlier.  The
order changes the cost, never which texts are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import read_documents

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rows drawn, on average, to estimate the rules' cost and selectivity.
SAMPLE_ROWS = 2_000

#: A text fails a rule where its condition holds.  n_words and the measures
#: of ``measured`` may be used, and the text itself.
RULES = {
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * size(split(text, '\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "few_letters": r"2 * length(regexp_replace(text, '\\P{L}+', '')) < word_chars",
    "capitals": r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > word_chars",
}

#: Bits of a sort key that hold a window's position; the rest hold its hash.
POSITION_BITS = 24


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, text and the measures n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text counts as empty and measures 0 throughout.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = rows.withColumn("_words", F.array_remove(F.split("text", BLANKS), ""))
    hashed = words.select(
        "doc_id", "text",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    windows = hashed.withColumn(
        "_windows",
        F.when(F.col("n_words") < 4, F.array().cast("array<long>")).otherwise(F.slice(F.transform(
            "_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
        ), F.lit(1), (F.col("n_words") - 2).cast("int"))),
    ).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    keys = F.transform("_windows", lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
    keyed = windows.withColumn("_keys", F.when(repeats, F.sort_array(keys)))
    place = lambda key: key.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    window = lambda i: F.get("_windows", place(F.get("_keys", i)))
    found = F.filter("_keys", lambda k, i: (
        F.coalesce(F.get("_windows", place(k)) == window(i + 1), F.lit(False))
        | ((i > 0) & (F.get("_windows", place(k)) == window(F.greatest(i - 1, F.lit(0)))))
    ))
    covered = F.size(F.array_distinct(F.flatten(F.transform(found, lambda k: F.array(place(k), place(k) + 1, place(k) + 2)))))
    lines = keyed.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return lines.select(
        "doc_id", "text", "n_words", "word_chars",
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_keys").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
    )


def cascade_order(rows: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules by rows rejected per second on a sample of ``rows``."""
    total = rows.select("doc_id").count()
    sample = measured(rows.sample(min(1.0, SAMPLE_ROWS / max(1, total)), 11)).persist()
    try:
        size, worth = sample.count(), {}
        for name, condition in rules.items():
            start = time.perf_counter()
            rejected = sample.select(F.count_if(F.expr(condition))).first()[0]
            worth[name] = (rejected + 0.5) / (size + 1) / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def apply_rules(docs: DataFrame, rules: dict[str, str] | None = None, order: list[str] | None = None) -> DataFrame:
    """The measures of every text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not so, and no rule of the cascade broken.
    """
    rules = RULES if rules is None else rules
    order = cascade_order(docs, rules) if order is None else order
    base_failed: Column = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), False)
    return measured(docs).withColumn("base_failed", base_failed).withColumn("kept", verdict.otherwise(True)).drop("text")


def keep_passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc_id"), "text")
    # Spark never moves a filter below a partition number, so the measures are not worked out anew in it.
    judged = apply_rules(whole).select("doc_id", "kept", F.spark_partition_id().alias("_partition"))
    return judged.where("kept and _partition >= 0").select("doc_id.*")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' measures and verdict for every document."""
    return apply_rules(read_documents(spark, data_dir))
