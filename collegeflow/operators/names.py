"""Names one typing error apart.

Two names of equal length that differ in one character are equal once the character at that place is
deleted from both; if one name has a character more, deleting it gives the other. So every name is
filed under the hash of itself and of each of its forms with one character deleted, and only equal hashes meet.
Most forms belong to one name alone; they are dropped right after the one shuffle of all forms.
Among names of the cleaned alphabet (68 characters), at most 68 share a form and a place, so no group grows
with the data. The pairs found are confirmed on the names themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.sources.workspace import stored


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs ``name_a`` < ``name_b`` of the distinct values of ``name`` that one edit turns into each other.

    An edit inserts, deletes or replaces exactly one character. Null is no name.
    """
    names = stored(names.where("name is not null").distinct().withColumn("id", F.monotonically_increasing_id()), "names")
    # Place 0 is the whole name. Small ids and 48 bits of the hash keep the many forms short.
    form = "xxhash64(if(i = 0, name, concat(left(name, i - 1), substr(name, i + 1))))"
    forms = F.expr(f"transform(sequence(0, length(name)), i -> shiftrightunsigned({form}, 16))")
    spots = names.select("id", F.posexplode(forms).alias("place", "form"))
    group = Window.partitionBy("form")
    shared = spots.withColumns({"first": F.min("id").over(group), "last": F.max("id").over(group)}).where("first <> last")
    alike = shared.groupBy("form").agg(F.collect_set(F.struct("id", "place")).alias("spots"))
    met = alike.select(F.explode("spots").alias("a"), "spots").select("a", F.explode("spots").alias("b"))
    met = met.where("a.id < b.id and (a.place = b.place or a.place = 0 or b.place = 0)")
    named = lambda side: names.select(F.col("id").alias(side), F.col("name").alias(f"name_of_{side}"))
    found = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(named("a"), "a").join(named("b"), "b")
    return found.where(F.levenshtein("name_of_a", "name_of_b", 1) == 1).select(
        F.least("name_of_a", "name_of_b").alias("name_a"), F.greatest("name_of_a", "name_of_b").alias("name_b")
    )
