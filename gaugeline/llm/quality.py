"""Document-level and host-level quality rules, using only native Spark.

A host whose documents mostly fail the rules is rejected entirely. Its observed failure rates are
first shrunk towards a beta prior fitted to all hosts, so that a small host is not rejected for two
bad pages, while a large host's rates are dominated by its own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_parse_url,
    var_samp,
)

from gaugeline.functions.columns import ColumnLike, as_column, clamp
from gaugeline.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    pack_row,
    unpack_row,
    sanitized_text,
    words,
)
from gaugeline.operators.lookups import lookup_join
from gaugeline.scratch import stored
from gaugeline.session import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Rule(NamedTuple):
    """A SQL condition under which a document fails, and the maximum failure rate per host."""

    name: str
    fails: str
    max_host_rate: float


TOO_SHORT = Rule("too_short", "n_words < 50", 0.8)
REPETITIVE = Rule("repetitive", "100 * n_repeat_words > 50 * n_words", 0.5)
HOST_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", "10 * n_symbols > n_words", 0.5),
    Rule("repeated_lines", "50 * n_dup_lines > n_words", 0.5),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words", 0.5),
)

# Bounds on the prior's weight, in documents. The maximum applies when hosts differ only by chance.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 5.0, 10_000.0


def extract_domain(url: ColumnLike) -> Column:
    """Return a URL's lowercase host without a leading `www.` or `m.`, or null if it has no host."""
    host = lower(try_parse_url(as_column(url), lit("HOST")))
    return regexp_replace(host, r"^(www|m)\.(?=.+\..)|\.$", "")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns without a shuffle. They are all zero for a null text.

    They count words, code points in words, the characters `#*$%&|<>`, lines that contain a word
    and duplicate an earlier line, and words covered by repeated trigrams.
    """
    text = sanitized_text()
    packed = pack_row(
        docs,
        words=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
    )
    with_trigrams = packed.withColumn("windows", _sorted_trigrams(col("words")))
    with_repeats = with_trigrams.withColumn(
        "repeats", _repeated_trigram_starts(col("windows"))
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    return unpack_row(
        with_repeats,
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def host_failure_rates(
    doc_metrics: DataFrame,
    host: ColumnLike = "source",
    rules: Sequence[Rule] = HOST_RULES,
) -> DataFrame:
    """Return `documents`, `failures`, `shrunk_rate` and `rejected` for each `host` and `rule`.

    The rate is the posterior mean under the rule's own prior. Rows with a null host are excluded.
    """
    outcomes = doc_metrics.select(
        as_column(host).alias("host"),
        array(*(expr(r.fails) for r in rules)).alias("failed"),
    )
    rule_aggs = [
        struct(
            lit(rule.name).alias("rule"),
            lit(float(rule.max_host_rate)).alias("max_rate"),
            F.count("*").alias("documents"),
            count_if(col("failed")[i]).alias("failures"),
        )
        for i, rule in enumerate(rules)
    ]
    by_host = (
        outcomes.where("host IS NOT NULL")
        .groupBy("host")
        .agg(array(*rule_aggs).alias("all"))
    )
    counts = materialize(by_host.select("host", inline("all")))
    weight = col("prior_weight")
    rate = (col("failures") + weight * col("prior_mean")) / (col("documents") + weight)
    return counts.join(broadcast(_fit_beta_priors(counts)), "rule").select(
        "host",
        "rule",
        "documents",
        "failures",
        rate.alias("shrunk_rate"),
        (rate > col("max_rate")).alias("rejected"),
    )


def apply_host_rules(
    doc_metrics: DataFrame,
    host: ColumnLike = "source",
    rules: Sequence[Rule] = HOST_RULES,
) -> DataFrame:
    """Add `base_failed`, `kept`, `host_rejected` and `host_rate` to documents with quality metrics.

    A document is kept unless it is itself too short or repetitive, or its host is rejected under
    any rule. `host_rate` is the host's highest shrunk rate. A document with a null host gets only
    the document-level checks, and duplicate rows each count towards their host's failure rates.
    """
    salt = F.hash("doc_id", *QUALITY_METRICS)
    rows = materialize(
        pack_row(doc_metrics, host=as_column(host).cast("string"), spread=salt)
    )
    rates = host_failure_rates(
        rows.select("row.*"), as_column(host).cast("string"), rules
    )
    host_results = rates.groupBy("host").agg(
        bool_or("rejected").alias("rejected"), F.max("shrunk_rate").alias("host_rate")
    )
    joined = lookup_join(
        rows, stored(host_results), ["host"], "left", spread_by=["spread"]
    )
    rejected = coalesce("rejected", lit(False)).alias("host_rejected")
    return (
        unpack_row(joined, rejected, "host_rate")
        .withColumn("base_failed", expr(TOO_SHORT.fails) | expr(REPETITIVE.fails))
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )


def _fit_beta_priors(counts: DataFrame) -> DataFrame:
    """Fit one beta prior per rule by the method of moments, weighting all hosts equally.

    The variance of the hosts' rates in excess of sampling variance gives the correlation between
    two documents from the same host, which is 1 / (1 + the prior's weight).
    """
    rate = col("failures") / col("documents")
    mean = avg(rate)
    sampling_variance = avg(1 / col("documents"))
    excess_variance = try_divide(var_samp(rate), mean * (1 - mean)) - sampling_variance
    correlation = coalesce(try_divide(excess_variance, 1 - sampling_variance), lit(0.0))
    clamped = clamp(correlation, 1 / (1 + MAX_PRIOR_WEIGHT), 1 / (1 + MIN_PRIOR_WEIGHT))
    return counts.groupBy("rule").agg(
        mean.alias("prior_mean"), (1 / clamped - 1).alias("prior_weight")
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(tokens) - 2, lit(0))
    shifted = (
        F.slice(tokens, shift, count).alias(f"word{shift}") for shift in (1, 2, 3)
    )
    starts = F.slice(sequence(lit(0), count), 1, count).alias("start")
    return sort_array(arrays_zip(*shifted, starts))


def _repeated_trigram_starts(trigrams: Column) -> Column:
    """Return the start positions of all duplicates in the sorted `trigrams`, in ascending order."""

    def same_words(left: Column, right: Column) -> Column:
        return (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )

    def has_duplicate(trigram: Column, i: Column) -> Column:
        return same_words(trigram, get(trigrams, i - 1)) | same_words(
            trigram, get(trigrams, i + 1)
        )

    return sort_array(F.filter(trigrams, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at `starts`, counting overlaps only once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)
