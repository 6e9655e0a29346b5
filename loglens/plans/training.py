"""Training jobs over ``train_samples``: dictionary, encoding, weights and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ml
from loglens.session import scratch_path
from loglens.sources.tables import read_table, stored
from loglens.sources.text import write_delimited


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return ml.parse_samples(read_table(spark, base, "train_samples").select("line"))


def feature_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feature names numbered from 0 in code-point order."""
    return ml.feature_dictionary(_samples(spark, base))


def encode_samples(spark: SparkSession, base: str) -> DataFrame:
    """0/1 labels with sorted distinct feature indices."""
    samples = _samples(spark, base)
    return ml.encode_samples(samples, ml.feature_dictionary(samples)).select("label", "indices")


def _train(samples: DataFrame, fraction: float = 1.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    dictionary = stored(ml.feature_dictionary(samples), "feature-dictionary")
    encoded = ml.encode_samples(samples, dictionary)
    return ml.train_logistic(encoded, dictionary, fraction=fraction, seed=seed), dictionary


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Weights after ten full rounds of gradient descent."""
    weights, _ = _train(_samples(spark, base))
    return weights


def train_logistic_sampled(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each round trains on a repeatable tenth of the samples chosen by a seeded hash."""
    weights, _ = _train(_samples(spark, base), fraction, seed)
    return weights


def feature_weights(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Weight per feature name; written as ``feature<TAB>weight`` lines."""
    weights, dictionary = _train(_samples(spark, base))
    named = ml.feature_weights(weights, dictionary)
    output = output or scratch_path(spark, "feature-weights")
    write_delimited(named, output, "\t", sort_by=["feature"], mode="overwrite")
    return named


def score_samples(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Trains on the labelled samples, then scores every line; written as Parquet."""
    weights, dictionary = _train(_samples(spark, base))
    lines = read_table(spark, base, "train_samples").select("line")
    return stored(ml.score_lines(lines, ml.feature_weights(weights, dictionary)), "scored-samples", output)


def click_model_evaluation(spark: SparkSession, base: str, output: str | None = None, folds: int = 5) -> DataFrame:
    """How well the model ranks samples it has not seen: ``(trained, held_out, auc)``; written as Parquet.

    Samples whose line has a CRC-32 divisible by ``folds`` are held out, so equal lines are never on both sides.
    """
    lines = read_table(spark, base, "train_samples").select("line")
    samples = lines.filter(F.substring_index("line", "\t", 1).isin(*ml.LABELS))
    held_out = F.crc32(F.encode("line", "UTF-8")) % folds == 0
    training = samples.filter(~held_out)
    weights, dictionary = _train(ml.parse_samples(training))
    scored = ml.score_lines(samples.filter(held_out), ml.feature_weights(weights, dictionary))
    counts = samples.agg(F.count_if(~held_out).alias("trained"), F.count_if(held_out).alias("held_out"))
    return stored(counts.crossJoin(F.broadcast(ml.ranking_quality(scored))), "click-model-evaluation", output)


# Sample names: label before the first tab; ';'-separated items named before their first ':'.
SAMPLE_NAMES_SQL = """
WITH s AS (
  SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS raw_label,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS feats,
         row_number() OVER () AS sid
  FROM train_samples),
names AS (SELECT sid, raw_label, split_part(item, ':', 1) AS feature
          FROM (SELECT sid, raw_label, unnest(string_split(feats, ';')) AS item FROM s)
          WHERE split_part(item, ':', 1) <> ''),
dict AS (SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT feature FROM names))
"""

FEATURE_DICTIONARY_SQL = SAMPLE_NAMES_SQL + "SELECT feature, idx FROM dict"

ENCODE_SAMPLES_SQL = SAMPLE_NAMES_SQL + """
SELECT CAST(CASE WHEN s.raw_label = '1' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       coalesce((SELECT list(DISTINCT d.idx ORDER BY d.idx) FROM names n JOIN dict d ON n.feature = d.feature WHERE n.sid = s.sid),
                []::INTEGER[]) AS indices
FROM s WHERE s.raw_label IN ('-1', '1')
"""
