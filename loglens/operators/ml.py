"""Sparse binary logistic regression on text samples ``label<TAB>name:value;...``.

Features are presence flags: a name present in a sample is 1.0, whatever its value.
Samples are encoded against a dictionary that numbers the distinct names in code-point
order, and training runs plain gradient descent as joins and aggregates: each round joins
the (one row per feature) weights to the sample-feature pairs, sums margins per sample,
and sums gradients per feature. The weights are stored with their size each round, so Spark broadcasts
them while they are small and no sample is moved to meet them. Nothing is collected to the driver but
scalar counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import with_position, with_running_total
from loglens.session import checkpoint_root
from loglens.sources.tables import stored

LABELS = {"-1": 0.0, "1": 1.0}


def parse_samples(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, raw_label, names)``: the text before the first tab, and the feature names after it.

    Items split on ';'; a name is the text before the first ':' (all of it if none); empty
    names are dropped.
    """
    parts = F.split(F.col(col), "\t", 2)
    items = F.split(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")), ";")
    names = F.filter(F.transform(items, lambda x: F.substring_index(x, ":", 1)), lambda x: x != "")
    return lines.select(*keep, parts[0].alias("raw_label"), names.alias("names"))


def feature_dictionary(samples: DataFrame) -> DataFrame:
    """``(feature, idx)``: distinct names of all samples numbered 0..D-1 by code point."""
    names = samples.select(F.explode("names").alias("feature")).distinct()
    numbered = with_position(names, ["feature"], "idx")
    return numbered.select("feature", (F.col("idx") - 1).cast("int").alias("idx"))


def encode_samples(samples: DataFrame, dictionary: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(sample_id, label, indices)`` for samples labelled ``-1`` (0.0) or ``1`` (1.0).

    ``indices`` holds the sorted distinct dictionary indices of the sample's names (names
    missing from the dictionary are left out). Other labels are dropped, or raise with
    ``on_error='fail'``.
    """
    label = F.when(F.col("raw_label") == "-1", 0.0).when(F.col("raw_label") == "1", 1.0)
    if on_error == "fail":
        label = F.coalesce(label, F.raise_error(F.concat(F.lit("bad label: "), F.col("raw_label"))))
    labelled = samples.select(label.alias("label"), "names").filter(F.col("label").isNotNull())
    keyed = labelled.withColumn("sample_id", F.monotonically_increasing_id())
    pairs = keyed.select("sample_id", "label", F.explode_outer("names").alias("feature"))
    indexed = pairs.join(dictionary, "feature", "left")
    grouped = indexed.groupBy("sample_id", "label").agg(F.sort_array(F.collect_set("idx")).alias("indices"))
    return grouped.select("sample_id", "label", F.col("indices").cast("array<int>").alias("indices"))


def _numbered_copies(rows: DataFrame, block: int = 10_000) -> DataFrame:
    """Every row with its number ``copy`` among its equals, from 1.

    Equal rows are counted, then written out again in blocks that are dealt to all tasks, so that a row
    which makes up much of the table passes through none of them alone.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(block).cast("long"))).alias("_first")
    blocks = counted.select("*", first).repartition(*rows.columns, "_first")
    last = F.least("_n", F.col("_first") + block - 1)
    return blocks.select(*rows.columns, F.explode(F.sequence("_first", last)).alias("copy"))


def train_logistic(
    encoded: DataFrame,
    dictionary: DataFrame,
    iterations: int = 10,
    step: float = 0.1,
    fraction: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``(idx, weight)`` after ``iterations`` rounds of gradient descent from zero.

    Round t moves every weight by ``-step / sqrt(t) * mean((sigmoid(w . x) - y) * x)`` over
    the round's samples. With ``fraction < 1`` each round uses the samples whose hash of seed,
    round, content and occurrence number falls under ``fraction``: a subset of about that share
    that does not depend on how the input is split. No intercept or penalty; every round runs.
    """
    spark = encoded.sparkSession
    checkpoint_root(spark)
    # Fix the sample ids and cut the encoding lineage before the rounds reuse it.
    samples = encoded.select("sample_id", "label", "indices")
    if fraction < 1.0:
        samples = _numbered_copies(encoded.select("label", "indices")).select(
            F.monotonically_increasing_id().alias("sample_id"), "label", "indices", F.xxhash64("label", "indices", "copy").alias("drawn"))
    else:
        samples = samples.withColumn("drawn", F.lit(0).cast("long"))
    samples = samples.checkpoint(eager=True)
    # Pairs are partitioned by sample once: the per-sample margin sum and the join of errors
    # back to pairs then need no further shuffle of the pairs.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        samples.select("sample_id", "label", "drawn", F.explode("indices").alias("idx"))
        .repartition(parts, "sample_id")
        .persist()
    )
    weights = stored(dictionary.select("idx", F.lit(0.0).alias("w")), "weights")
    # With every sample in every round the mean's denominator is one count for all rounds.
    total = float(samples.count()) if fraction >= 1.0 else None
    for t in range(1, iterations + 1):
        if fraction < 1.0:
            draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(t), F.col("drawn")), F.lit(1_000_000))
            chosen = draw < F.lit(int(fraction * 1_000_000))
            used = samples.filter(chosen)
            used_pairs = pairs.filter(chosen)
        else:
            used, used_pairs = samples, pairs
        # Number of samples in the round (samples without features count here although they
        # add nothing to any gradient); for sampled rounds a scalar subquery.
        n = F.lit(total) if total is not None else used.select(F.count(F.lit(1)).cast("double")).scalar()
        margins = used_pairs.join(weights, "idx").groupBy("sample_id", "label").agg(F.sum("w").alias("m"))
        errors = margins.select("sample_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m"))) - F.col("label")).alias("e"))
        grads = used_pairs.join(errors, "sample_id").groupBy("idx").agg(F.sum("e").alias("g"))
        rate = step / (t ** 0.5)
        weights = stored(weights.join(grads, "idx", "left").select(
            # A round without samples has no gradient; the floor of 1 only avoids 0 / 0.
            "idx", (F.col("w") - F.lit(rate) * F.coalesce(F.col("g"), F.lit(0.0)) / F.greatest(n, F.lit(1.0))).alias("w")
        ), "weights")
    pairs.unpersist()
    return weights.select("idx", F.col("w").alias("weight"))


def feature_weights(weights: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(feature, weight)``: trained weights mapped back to feature names."""
    return dictionary.join(weights, "idx").select("feature", "weight")


def score_lines(lines: DataFrame, weights: DataFrame, col: str = "line") -> DataFrame:
    """``(line, label, score)``: the model's probability of label 1 for every line, repeats included.

    ``weights`` holds ``(feature, weight)``; a line's names count once each, unknown ones not at all.
    ``label`` is 0.0 or 1.0, or null for lines without either label.
    """
    numbered = stored(lines.select(F.monotonically_increasing_id().alias("row"), F.col(col).alias("line")), "lines-to-score")
    named = parse_samples(numbered, keep=("row",)).select("row", F.explode(F.array_distinct("names")).alias("feature"))
    margins = named.join(weights, "feature").groupBy("row").agg(F.sum("weight").alias("margin"))
    label = F.substring_index("line", "\t", 1)
    scored = numbered.join(margins, "row", "left")
    return scored.select(
        "line", F.when(label == "-1", 0.0).when(label == "1", 1.0).alias("label"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.coalesce("margin", F.lit(0.0))))).alias("score"))


def ranking_quality(scored: DataFrame, digits: int = 9) -> DataFrame:
    """One row with ``auc``: how often a sample of label 1 scores above one of label 0, equals counting half.

    Scores are compared to ``digits`` decimals, so the order of summation decides nothing. Null without
    samples of both labels. Pairs are counted from running totals over the distinct scores, which stay spread over
    range partitions.
    """
    counts = scored.groupBy(F.round("score", digits).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    ranked = with_running_total(counts, ["score"], "zeros", "below")
    won = F.sum(F.col("ones") * (F.col("below") + F.col("zeros") / 2))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return ranked.agg(F.when(pairs > 0, won / pairs).alias("auc"))
