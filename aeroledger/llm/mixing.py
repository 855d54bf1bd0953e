"""Mixing sources into a training order by a curriculum that changes over time.

Every source has a weight schedule: knots in training time from 0 to 1 between
which its weight runs straight. The area under the schedule is the source's
weight overall and fixes how many words the mix takes from it. A source gives
at most `MOST_PASSES` times its size; what it cannot give is shared among the
others by weight until no source is above that.

Each source lines up its documents in a fixed random order, pass after pass.
The schedule's running area says how many words are due by any time; a document
takes the time at which its middle word is due. Sorting by that time gives the
training order.

Defined results: a null text has no words, and documents without words are not
taken; documents with a null source form a source of their own, last in order;
repeated rows are documents of their own; an empty table gives no rows; columns
other than `doc_id`, `text` and `source` pass through `training_order` unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_PASSES = 3
BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def rising_and_falling(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), swing: float = 0.5) -> DataFrame:
    """A schedule for `sources`: weights repeat in the sources' order, and every other source rises while the rest fall.

    A weight moves by `swing` of itself to both sides; its mean over the training stays as given.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    turn = F.when(rank % 2 == 0, F.lit(swing)).otherwise(F.lit(-swing))
    knot = lambda time, share: F.struct(F.lit(time).alias("time"), (weight * share).alias("weight"))
    return sources.select("source", F.array(knot(0.0, 1 - turn), knot(1.0, 1 + turn)).alias("knots"))


def schedule_segments(knots: Column) -> Column:
    """The stretches between knots: start, length, weight at both ends, area, and the area before them."""
    count = F.size(knots) - 1
    stretch = lambda i: F.struct(
        knots[i]["time"].alias("start"), (knots[i + 1]["time"] - knots[i]["time"]).alias("length"),
        knots[i]["weight"].alias("from"), knots[i + 1]["weight"].alias("to"),
        ((knots[i]["weight"] + knots[i + 1]["weight"]) / 2 * (knots[i + 1]["time"] - knots[i]["time"])).alias("area"))
    stretches = F.transform(F.sequence(F.lit(0), count - 1), stretch)
    return F.transform(stretches, lambda s, i: s.withField(
        "before", F.aggregate(F.slice(stretches, 1, i), F.lit(0.0), lambda total, x: total + x["area"])))


def time_of(area: Column, segments: Column) -> Column:
    """The time by which the schedule's running area reaches `area`: the area's inverse within its stretch."""
    reached = F.filter(segments, lambda s: (s["before"] <= area) & (s["area"] > 0))
    s = F.element_at(reached, -1)
    rest, slope = area - s["before"], (s["to"] - s["from"]) / s["length"]
    root = F.sqrt(F.greatest(s["from"] * s["from"] + 2 * slope * rest, F.lit(0.0)))
    return s["start"] + F.coalesce(F.least(F.try_divide(2 * rest, s["from"] + root), s["length"]), F.lit(0.0))


def source_targets(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Words to take from each source (`source`, `source_size`): `target`, beside its schedule's `segments` and `weight`.

    All words together are shared by weight. With sources in order of size per
    weight, those before some place give all they can and the rest share evenly;
    the first source that is not above its limit marks the place.
    """
    schedule = schedule.select(F.col("source").alias("scheduled"), "knots")
    sized = sizes.join(schedule, F.col("source").eqNullSafe(F.col("scheduled"))).select(
        "source", "source_size", schedule_segments(F.col("knots")).alias("segments"))
    last = F.element_at("segments", -1)
    sized = sized.withColumn("weight", last["before"] + last["area"]).withColumn("most", F.lit(float(MOST_PASSES)) * F.col("source_size"))
    by_limit = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = F.try_divide(left, F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(share * F.col("weight") <= F.col("most"), share)
    level = F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.coalesce(level * F.col("weight"), F.col("most")), F.col("most"))
    return sized.withColumn("target", target)


def mix_sources(docs: DataFrame, size: Column | None = None, schedule: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Every document with `size`, `source_size`, `target`, `taken` (words) and `positions`.

    `positions` has one training time for each copy that the mix takes, in
    order; it is empty for documents that are not taken. The columns of `docs`
    come along as `row_<name>`. size: words of a row, counted in `text` unless
    given. schedule: `source` and `knots`, an array of (time, weight) from time
    0 to 1, for every source; by default `rising_and_falling`.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    work = [F.col("source"), (word_count(F.col("text")) if size is None else size).alias("size"), draw.alias("draw"),
            F.shiftrightunsigned(draw, 64 - BUCKET_BITS).alias("bucket")]
    rows = docs.select(*(F.col(f"`{c}`").alias(f"row_{c}") for c in docs.columns), *work)

    buckets = docs.select(*work).groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, schedule or rising_and_falling(sizes))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source", "most")

    inside = Window.partitionBy("source", "bucket").orderBy("draw", "row_doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined_up = rows.withColumn("end", F.sum("size").over(inside))
    lined_up = lined_up.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    middle = F.col("start") + F.col("end") - F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    copies = F.least(F.greatest(copies, F.lit(0)), F.lit(MOST_PASSES)).cast("int")
    due = lambda copy: (copy * F.col("source_size") + F.col("middle")) / F.col("target") * F.col("weight")
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda copy: time_of(due(copy), F.col("segments")))
    return lined_up.withColumns({"middle": middle, "copies": copies}).select(
        *(f"`row_{c}`" for c in docs.columns), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions"))


def training_order(docs: DataFrame, schedule: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, one row for each copy, sorted by training time; columns as in `docs`."""
    copies = mix_sources(docs, schedule=schedule, seed=seed)
    copies = copies.select(*(f"`row_{c}`" for c in docs.columns), F.explode("positions").alias("position"))
    return copies.orderBy("position", "row_doc_id").select(*(F.col(f"`row_{c}`").alias(c) for c in docs.columns))
