"""A corpus mixed from its sources to target weights, by order sampling with whole copies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tictrail.llm.hashing import words
from tictrail.session import shared_dir

#: Weights of the sources in code point order (null last), repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own words.
MOST_COPIES = 3
#: Steps of the ranking in which words are summed before single documents are ranked.
BINS = 4096
#: Most sources whose table is sent to every task; more are joined by a shuffle.
FEW_SOURCES = 100_000


def with_words(docs: DataFrame, column: str) -> DataFrame:
    """The documents with their number of words; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.binary())
            sizes = [len(words(np.frombuffer(t.as_buffer(), np.uint8))[0]) if len(t.as_py()) else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], [*batch.schema.names, column])

    return docs.mapInArrow(count, docs.withColumn(column, F.lit(0).cast("long")).schema)


def chance(seed: int) -> Column:
    """A number in (0, 1) that depends on the document alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))


def rank(u: Column, odds_of: Column) -> Column:
    """The place in the order: random odds over inclusion odds, folded into (0, 1)."""
    ratio = u / (1 - u) * (1 - odds_of) / odds_of
    return F.when(odds_of <= 0, 1.0).otherwise(ratio / (1 + ratio))


def source_plan(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Per source: source_size, target, whole (copies that every document gets) and odds (of one more).

    Targets share out all words by weight.  A source stops at MOST_COPIES
    times its size; in the order of size over weight, sources stop first, and
    what is left goes to the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / F.sum("weight").over(after))
    # The first source that does not reach its limit sets the words a unit of weight gets from then on.
    reached = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    final = level.withColumn("per_weight", reached.over(Window.partitionBy())["level"])
    target = F.least("limit", F.coalesce(F.col("per_weight") * F.col("weight"), F.col("limit")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        final.withColumn("target", target)
        .withColumn("whole", F.floor(copies + 1e-12))
        .withColumn("odds", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .select("source", "source_size", "target", "whole", "odds")
    )


def joined(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their source's row, matched by source, null included."""
    sources = sources.withColumnRenamed("source", "_source")
    small = F.broadcast(sources) if sources.count() <= FEW_SOURCES else sources
    return docs.join(small, docs["source"].eqNullSafe(small["_source"])).drop("_source")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The documents with size, source_size, target and copies, the number of times the mix takes each.

    Size is counted in words.  Every document of a source gets the same whole
    copies; the words still missing come from the documents first in a random
    order (random odds over inclusion odds), up to the missing number, and one
    more that fits the rest best.  The order depends on doc_id and text alone, so reruns
    agree; repeated rows are taken together or not at all.  Null sources form
    one source, empty texts have size 0, an empty table stays empty.  Columns
    of these names in `docs` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "whole", "odds", "cut", "filler", "_u")
    counted = with_words(docs, "size").withColumn("_u", chance(seed))
    shared_dir(docs.sparkSession)
    sized = counted.select("source", "size", "_u").checkpoint()
    plan = source_plan(sized, weights).checkpoint()
    ranked = joined(sized, plan).where("odds > 0 and size > 0").withColumn("_rank", rank(F.col("_u"), F.col("odds")))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    binned = ranked.withColumn("_bin", F.floor(F.col("_rank") * BINS)).withColumn("missing", missing)
    bins = binned.groupBy("source", "_bin").agg(F.sum("size").alias("_words"), F.first("missing").alias("missing"))
    so_far = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_words")
    edge = (
        bins.withColumn("_before", so_far)
        .where("_before < missing and _before + _words >= missing")
        .select(F.col("source").alias("_s"), F.col("_bin").alias("_b"), "_before")
    ).checkpoint()
    near = binned.join(
        F.broadcast(edge) if edge.count() <= FEW_SOURCES else edge,
        binned["source"].eqNullSafe(edge["_s"]) & (F.col("_bin") == F.col("_b")),
    )
    until = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_rank"))
    fits = near.withColumn("_until", until).where("_until <= missing").groupBy("source").agg(
        F.max("_rank").alias("_last"), F.max("_until").alias("_until")
    )
    # Without such a document, the cut lies at the start of the step.
    cuts = (
        edge.join(fits, F.col("_s").eqNullSafe(fits["source"]), "left")
        .select("_s", F.coalesce("_last", F.col("_b") / BINS - 1e-15).alias("cut"), F.coalesce("_until", "_before").alias("_sum"))
        .checkpoint()
    )
    # One document from behind the cut, the best in size, closes most of the remaining gap.
    rest = binned.join(
        F.broadcast(cuts) if cuts.count() <= FEW_SOURCES else cuts, binned["source"].eqNullSafe(cuts["_s"])
    ).where("_rank > cut")
    gap = F.col("missing") - F.col("_sum")
    off = F.abs(F.col("size") - gap)
    last = rest.where(off < gap).groupBy("_s").agg(F.min_by("_rank", F.struct(off, "_rank")).alias("filler"))
    cuts = cuts.join(last.withColumnRenamed("_s", "_t"), F.col("_s").eqNullSafe(F.col("_t")), "left")
    plan = plan.join(cuts.select("_s", "cut", "filler"), plan["source"].eqNullSafe(F.col("_s")), "left").drop("_s").checkpoint()
    # Where rounding leaves no crossing, the missing words are all of the source's.
    place = rank(F.col("_u"), F.col("odds"))
    extra = (F.col("odds") > 0) & ((place <= F.coalesce("cut", F.lit(1.0))) | F.coalesce(place == F.col("filler"), F.lit(False)))
    copies = (F.col("whole") + F.when(extra, 1).otherwise(0)).cast("long")
    return joined(counted, plan).withColumn("copies", copies).drop("_u", "whole", "odds", "cut", "filler")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document, in words."""
    out = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
