"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are summed, the mix's total is shared out by weight, and the
quotient is the source's repetition rate.  A document is taken ``floor(rate)`` times,
and once more if the number drawn from its hash lies below the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import SPACES, beside_other_columns, documents, staged
from railstar.operators.keys import assign_surrogate_keys

# Draws are compared in steps: first by the upper bits, then by the lower bits.
_STEP_BITS = 12
_STEPS = 1 << _STEP_BITS
# Sources are joined by a key that is never null; names get a letter in front.
NO_SOURCE = ""


def word_count(text: Column) -> Column:
    """Words between white space; none for null."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), "^" + SPACES, "")
    return F.when(words == "", 0).otherwise(
        F.size(F.split(F.regexp_replace(words, SPACES + "$", ""), SPACES))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float
                   ) -> DataFrame:
    """Add ``target`` to (source_key, source_size).

    Sources in order of their names, null last, get ``weights`` in turn.  They share
    ``share`` times all words by weight; no target exceeds ``most`` times its source,
    and what is cut off goes to the others by weight until none is above.
    """
    ranked = assign_surrogate_keys(sizes, [F.col("source_key") == NO_SOURCE, F.col("source_key")], "rank")
    turn = (F.col("rank") - 1) % len(weights)
    weighted = staged(ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("limit", F.col("source_size") * most), "weights")
    # Words per unit of weight: raised until the sources below their limit take the rest.
    per_weight, before = 0.0, -1.0
    while per_weight > before * (1 + 1e-12):
        before = per_weight
        at_limit = F.col("limit") <= F.col("weight") * before
        total, fixed, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, F.col("limit"))),
            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if open_weight:
            per_weight = max(before, (share * total - (fixed or 0.0)) / open_weight)
    return weighted.select("source_key", "source_size", F.least(
        "limit", F.col("weight") * per_weight).alias("target"))


def _reached(draws: DataFrame, step: Column, wanted: DataFrame) -> DataFrame:
    """For each source, the step of its draws in which the running sum of words passes
    ``wanted``, and what is still wanted before that step.

    A source has at most ``_STEPS`` steps, so no group grows with the data.
    """
    sums = draws.groupBy("source_key", step.alias("step")).agg(F.sum("size").alias("words"))
    by_source = sums.groupBy("source_key").agg(
        F.array_sort(F.collect_list(F.struct("step", "words"))).alias("steps"))
    passed = F.aggregate(
        "steps", F.struct(F.lit(None).cast("long").alias("step"), F.col("wanted").alias("left")),
        lambda at, x: F.when(at["step"].isNotNull(), at)
        .when(x["words"] > at["left"], F.struct(x["step"].cast("long").alias("step"),
                                                at["left"].alias("left")))
        .otherwise(F.struct(at["step"].alias("step"), (at["left"] - x["words"]).alias("left"))))
    return (by_source.join(wanted, "source_key").withColumn("at", passed)
            .select("source_key", "at.step", F.col("at.left").alias("wanted")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; columns of it with the new names
    are replaced.  ``copies`` says how often the mix takes the document.  The draw
    depends only on the document's id and text, so reruns agree.  The border that decides
    the last copy is the rate's fraction, moved to where the words that the draws really
    select come nearest to the target; a few long documents can't throw a source off.

    A null text has no words, a null source is a source of its own, and rows that repeat
    share their draw.  An empty table gives no rows.
    """
    return beside_other_columns(
        docs, ["doc_id", "source", "text"], lambda rows: _mix(rows, weights, share, most),
        ("size", "source_size", "target", "copies"))


def _mix(docs: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    docs = (docs.withColumn("size", word_count(F.col("text")))
            .withColumn("source_key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(NO_SOURCE)))
            .withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"),
                                                     64 - 2 * _STEP_BITS)))
    draws = staged(docs.groupBy("source_key", "draw").agg(F.sum("size").alias("size")), "draws")
    sizes = draws.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = staged(source_targets(sizes, weights, share, most).withColumn("times", F.floor(rate))
                     .withColumn("wanted", F.col("target") - F.col("times") * F.col("source_size")),
                     "targets")
    upper_step = F.shiftright("draw", _STEP_BITS)
    upper = _reached(draws, upper_step, targets.select("source_key", "wanted"))
    near = (draws.join(upper.withColumnRenamed("step", "upper"), "source_key")
            .where(upper_step == F.col("upper")).select("source_key", "draw", "size"))
    lower = _reached(near, F.col("draw"), upper.select("source_key", "wanted"))
    # The draw at the border is selected if that comes nearer to what is wanted.
    border = lower.withColumnRenamed("step", "draw").join(near, ["source_key", "draw"]).select(
        "source_key", (F.col("draw") + (F.col("wanted") * 2 > F.col("size")).cast("long"))
        .alias("border"))
    # Without a border every draw is selected, or none if nothing is wanted.
    otherwise = F.when(F.col("wanted") > 0, _STEPS * _STEPS).otherwise(0)
    rates = staged(targets.join(border, "source_key", "left").select(
        "source_key", "source_size", "target", "times",
        F.coalesce("border", otherwise).alias("border")), "rates")
    return docs.join(rates, "source_key").withColumn(
        "copies", F.col("times") + (F.col("draw") < F.col("border")).cast("long"))


def repeated(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it."""
    times = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.withColumn("_copy", F.explode(times)).drop("_copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document, with its source's size and target."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
