"""Mixing sources to target weights by Pareto order sampling of whole documents.

Each source gets a target number of words. Its documents get expected copies, longer ones more, that
add up to the target. The whole part of them is certain. For the rest, documents are ranked by
their random odds divided by their odds of inclusion, and the first ones fill what is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.texts import small_side
from logweave.session import materialize

RANK_BANDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def fill(groups: DataFrame, within: Sequence[str], total: Column, weight: Column, most: Column) -> DataFrame:
    """Adds `level`: each group gets `level * weight`, at most `most`, and all within one part get `total`.

    What a full group can't take is shared among the others by weight until none is above its most.
    `level` is null where even full groups stay below the total.
    """
    part = Window.partitionBy(*within).orderBy("_full_at", *[c for c in groups.columns if c not in within])
    so_far = part.rowsBetween(Window.unboundedPreceding, -1)
    to_come = part.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    tried = groups.withColumns({"_weight": weight, "_most": most}).withColumn("_full_at", F.col("_most") / F.col("_weight"))
    tried = tried.withColumn(
        "_level", (total - F.coalesce(F.sum("_most").over(so_far), F.lit(0))) / F.sum("_weight").over(to_come))
    # All groups that are full sooner stay at their most; the first one that is not sets the level.
    fits = F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))
    return tried.withColumn("level", F.min(fits).over(Window.partitionBy(*within))["_level"]).drop(
        "_weight", "_most", "_full_at", "_level")


def source_targets(sized: DataFrame, weights: Sequence[float], growth: float, most_copies: float) -> DataFrame:
    """One row per source, by code point with null last: `source_size` and `target` in words.

    `weights` repeat along the sources. This table has a row per source and is handled as a whole.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") - 1) % len(weights) + 1)
    sources = sources.withColumns({"_w": weight, "_all": F.sum("source_size").over(Window.partitionBy()) * growth})
    most = most_copies * F.col("source_size")
    filled = fill(sources, [], F.col("_all"), F.col("_w"), most)
    return filled.select(
        "source", "source_size", F.coalesce(F.least(F.col("level") * F.col("_w"), most), most).cast("double").alias("target"))


def unit(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1, fixed by key and seed."""
    return (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    growth: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """One row per row of `docs`: its words (`size`), its source's words and target, its `copies`, the words `taken`.

    All targets together are `growth` times all words. No document gets over `most_copies` copies. A
    source misses its target by less than the document that fills the last gap best; a source without
    words has the target 0. Null texts have no words, null sources count as one source. The same rows
    and seed give the same mix; repeated rows are ranked alike.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, growth, most_copies), "mix-targets")

    def same_source(other: str) -> Column:
        return F.col("d.source").eqNullSafe(F.col(f"{other}.source"))

    # Longer documents hold more context, so their expected copies rise with the length's power of two.
    length = F.floor(F.log2(F.col("size") + 1)).cast("int")
    bands = sized.withColumn("length", length).groupBy("source", "length").agg(F.sum("size").alias("words"))
    bands = bands.alias("d").join(small_side(targets, 100).alias("t"), same_source("t")).select("d.*", "source_size", "target")
    tilt = F.col("length") + 1
    expected = fill(bands, ["source"], F.col("target"), tilt * F.col("words") + F.lit(1e-9), F.lit(most_copies) * F.col("words"))
    expected = expected.select(
        "source", "length", "source_size", "target",
        F.coalesce(F.least(F.col("level") * tilt, F.lit(most_copies)), F.lit(most_copies)).cast("double").alias("expected"))
    # Tables with a row or a few per source are small: sent to all tasks, they leave a hot source where it is.
    expected = small_side(materialize(expected, "mix-bands"), 100)
    ranked = sized.withColumn("length", length).alias("d").join(
        expected.alias("e"), same_source("e") & (F.col("d.length") == F.col("e.length"))
    ).select("d.id", "d.source", "d.size", "source_size", "target", "expected")
    certain = F.floor(F.col("expected") + 1e-6)  # so that rounding leaves no certain copy to chance
    share = F.greatest(F.col("expected") - certain, F.lit(0.0))
    u = unit(F.col("id"), seed)
    odds = u / (1 - u) / (share / (1 - share))
    ranked = materialize(ranked.select(
        "id", "source", "size", "source_size", "target", certain.cast("int").alias("certain"),
        F.when((share > 1e-6) & (F.col("size") > 0), odds / (1 + odds)).alias("rank")), "mix-ranks")

    # Which band of ranks holds the end of each source's sample: only its rows need an order.
    band = F.floor(F.col("rank") * RANK_BANDS)
    by_band = ranked.groupBy("source", "target", band.alias("band")).agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("words"),
        F.sum(F.col("certain") * F.col("size")).alias("sure"))
    whole = Window.partitionBy("source")
    before = whole.orderBy(F.col("band").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    by_band = by_band.select(
        "source", "band", "words", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"),
        (F.col("target") - F.sum("sure").over(whole)).alias("rest"))
    last = by_band.where("words is not null and before <= rest and before + words > rest")
    ends = by_band.groupBy("source").agg(F.first("rest").alias("rest")).alias("d").join(
        last.alias("l"), same_source("l"), "left").select("d.source", "d.rest", F.col("l.band").alias("end"), "before")
    ends = small_side(materialize(ends, "mix-ends"), 100)
    chosen = ranked.alias("d").join(ends.alias("e"), same_source("e")).select("d.*", "e.rest", "e.end", "e.before")
    in_end = chosen.where(band == F.col("end")).withColumn("words", F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)))
    others = chosen.where(F.col("end").isNull() | F.col("rank").isNull() | (band != F.col("end"))).withColumn(
        "words", F.lit(None).cast("long"))
    extra = F.when(F.col("rank").isNull(), False).when(F.col("words").isNotNull(), F.col("words") <= F.col("rest")).otherwise(
        F.col("end").isNull() | (band < F.col("end")))
    chosen = materialize(in_end.unionByName(others).withColumn("extra", extra), "mix-chosen")

    # The gap that is left is shorter than the next document: the one that fits it best closes it.
    gap = chosen.groupBy("source").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("gap"))
    gap = small_side(materialize(gap, "mix-gaps"), 100)
    left = chosen.where("not extra and rank is not null").alias("d").join(gap.alias("g"), same_source("g")).where("abs(size - gap) < gap")
    # Rows that share an id are taken together, so they must fit together.
    left = left.groupBy("d.source", "id", "rank", "gap").agg(F.sum("size").alias("size")).where("abs(size - gap) < gap")
    closing = left.groupBy("source").agg(F.min_by("id", F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "id")).alias("closing"))
    closing = small_side(materialize(closing, "mix-closing"), 100)
    result = chosen.alias("d").join(closing.alias("c"), same_source("c"), "left")
    copies = F.col("certain") + (F.col("extra") | F.coalesce(
        (F.col("id") == F.col("closing")) & F.col("rank").isNotNull(), F.lit(False))).cast("int")
    return result.select(
        F.col("id").alias(id_col), F.col("d.source").alias(source_col), "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of `docs`, each as often as `mix_sources` takes it; settings are passed on.

    Rows that share an id, or have none, are taken equally often.
    """
    copies = mix_sources(docs, id_col, **settings).groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies"))
    copies = small_side(materialize(copies.where("copies > 0"), "mix-copies"), 24)
    taken = docs.join(copies, docs[id_col].eqNullSafe(copies["id"]))
    row = F.struct(*[docs[c] for c in docs.columns])
    return taken.select(F.explode(F.array_repeat(row, copies["copies"])).alias("row")).select("row.*")
