"""Secrets in texts, told from copied examples by how many owners have them.

A key that a tutorial shows turns up in the texts of many owners; a live one stays with the owner who leaked
it. Every candidate value is hashed and counted over the whole corpus by distinct repositories and owners.
All work is done by Spark's own functions. Of the values only digests are written.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.texts import small_side
from logweave.session import materialize


class Kind(NamedTuple):
    """A pattern of secrets: its matches don't overlap, and those whose value is too short are dropped."""

    pattern: str
    value: int  # group with the value
    shortest: int
    value_like: str = ""  # what the value must contain besides


KINDS = {
    "assign": Kind(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 2, 6),
    "access": Kind(r"AKIA[A-Z0-9]+", 0, 20),
    "hex": Kind(r"[0-9a-f]{24,}", 0, 24),
    # Random-looking words without a telling name: capitals, small letters and three digits.
    "opaque": Kind(r"[A-Za-z0-9_-]{20,}", 0, 20, r"^(?=.*[A-Z])(?=.*[a-z])(?=(?:[^0-9]*[0-9]){3})"),
}
# Kinds that count as secrets only where their value belongs to few owners.
OWNED_ONLY = ("opaque",)


def candidates(text: Column, kind: str) -> Column:
    """Matches of a kind in `text`, in order: the characters before each since the last one, its length, its value's digest.

    The digest is null if the match is to be dropped; it still counts for the places of later ones.
    """
    spec = KINDS[kind]
    hits = F.regexp_extract_all(text, F.lit(spec.pattern), F.lit(0))
    gaps = F.slice(F.split(text, spec.pattern, -1), F.lit(1), F.size(hits))

    def measured(gap: Column, hit: Column) -> Column:
        value = F.regexp_extract(hit, spec.pattern, spec.value) if spec.value else hit
        good = F.length(value) >= spec.shortest
        if spec.value_like:
            good = good & value.rlike(spec.value_like)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(hit).alias("size"),
                        F.when(good, F.unhex(F.substring(F.sha2(value, 256), 1, 32))).alias("value"))

    return F.when(text.rlike(spec.pattern), F.zip_with(gaps, hits, measured))


def shared_values(found: DataFrame) -> DataFrame:
    """(value, repositories, owners) of the values that more than one repository has; a null counts as one more."""
    counted = found.where("value is not null").groupBy("value").agg(
        F.count_distinct(F.struct("repository")).alias("repositories"), F.count_distinct(F.struct("owner")).alias("owners"))
    return counted.where("repositories > 1")


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", repository_col: str = "doc_id", owner_col: str = "source",
    text_col: str = "text", most_owners: int = 2,
) -> DataFrame:
    """One row per row of `docs`: its id and `secrets`, an array sorted by place.

    Each secret has its `start` and `end` in characters (end exclusive), its `kind`, the numbers of
    distinct `repositories` and `owners` that have its value anywhere in the corpus, and `live`: at most
    `most_owners` have it, so that it's not a copied example. Values of no telling kind ("opaque") are
    listed only if live. Null and empty texts have no secrets. Repeated rows give a row each, and count as
    one repository. Rows with a null id, repository or owner take part. Other columns are not read.
    """
    text = docs[text_col].cast("string")
    in_order = [F.coalesce(candidates(text, k), F.array().cast("array<struct<kind:string,gap:int,size:int,value:binary>>")) for k in KINDS]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"), docs[repository_col].alias("repository"),
                       docs[owner_col].alias("owner"), F.concat(*in_order).alias("all"))
    found = rows.select("row", "id", "repository", "owner", F.posexplode_outer("all").alias("place", "c"))
    found = materialize(found.select("row", "id", "repository", "owner", "place", "c.*"), "secret-candidates")
    shared = materialize(shared_values(found), "shared-secrets")
    before = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.where("place is not null").repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    known = placed.join(small_side(shared, 48), "value", "left").withColumns({
        "repositories": F.coalesce("repositories", F.lit(1)), "owners": F.coalesce("owners", F.lit(1))})
    live = F.col("owners") <= most_owners
    rank = F.array_position(F.lit([*KINDS]), F.col("kind"))
    secret = F.struct((F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "end", "kind", "repositories", "owners", live.alias("live"))
    listed = F.when(F.col("value").isNotNull() & (live | ~F.col("kind").isin(*OWNED_ONLY)), secret)
    with_matches = known.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(listed)).alias("secrets")).drop("row")
    without = found.where("place is null").select("id", F.array().cast(with_matches.schema["secrets"].dataType).alias("secrets"))
    return with_matches.unionAll(without).withColumnRenamed("id", id_col)


def of_kinds(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def spans(secrets: Column, *kinds: str) -> Column:
    """Secrets of some kinds as text: kind:start:end of each, joined by commas."""
    return F.array_join(F.transform(
        of_kinds(secrets, *kinds), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
