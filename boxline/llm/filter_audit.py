"""Audit of document filters that run one after the other: what each removes, repeats and costs in every order.

Every filter leaves one table of the ids that fail it.  What a filter removes after others depends only on the set
of filters before it, not on their order, so joins run once for each set: left-anti joins with the failing ids of
the set give the documents that survive it and those that a next filter still removes; a left-semi join gives those
that it would have removed too late.  The joins carry ids and label flags, never texts.

Defined results: rows that share an id are kept or removed together; a null part is a part of its own; every part
has a row for every order and step, with zeros where nothing happens; an empty population gives no rows.
"""

from __future__ import annotations

import string
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.llm.tables import stored
from boxline.session import scratch_dir

PARALLEL_JOBS = 4
COUNTS = ["removed", "redundant", "good_lost", "toxic_lost"]


def failing_ids(population: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Store one table for each filter, the rows of ``population`` whose ``id`` fails it; returns all with their ``filter``."""
    folder = scratch_dir(population.sparkSession, "failing-ids")
    for name, ids in failing.items():
        population.join(ids.select("id"), "id", "left_semi").write.parquet(f"{folder}/filter={name}")
    schema = population.schema.add("filter", "string")
    return population.sparkSession.read.schema(schema).parquet(folder)


def after_set(population: DataFrame, parts: DataFrame, fails: DataFrame, earlier: tuple[str, ...], later: tuple[str, ...]) -> DataFrame:
    """Counts once the filters ``earlier`` have run.

    The row without ``filter`` counts the survivors of each part; the others what each filter of ``later`` then does.
    """
    gone = fails.where(F.col("filter").isin(*earlier)).select("id")
    further = fails.where(F.col("filter").isin(*later))
    one, good, toxic = F.lit(1).cast("long"), F.col("good").cast("long"), F.col("toxic").cast("long")

    def rows(found: DataFrame, name: Column, **counted: Column) -> DataFrame:
        return found.select("part", name.alias("filter"), *[counted.get(c, F.lit(0).cast("long")).alias(c) for c in ["kept", *COUNTS]])

    counted = (rows(population.join(gone, "id", "left_anti"), F.lit(None).cast("string"), kept=one)
               .union(rows(further.join(gone, "id", "left_anti"), F.col("filter"), removed=one, good_lost=good, toxic_lost=toxic))
               .union(rows(further.join(gone, "id", "left_semi"), F.col("filter"), redundant=one))
               .union(rows(parts, F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, later))))))
    return (counted.groupBy("part", "filter").agg(*[F.sum(c).alias(c) for c in ["kept", *COUNTS]])
            .select(F.lit(set_name(earlier)).alias("earlier"), "*"))


def set_name(filters: tuple[str, ...]) -> str:
    return ",".join(sorted(filters))


def audit_orders(population: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What every filter does at every step of every order.

    ``population`` has one row (id, part, good, toxic) for each document; ``failing`` names the filters and gives the
    ids that fail them.  Returns part, filter_order, step, filter, kept, removed, redundant (failing, but removed
    earlier), unique_fails (failing no other filter), good_lost, toxic_lost, and shapley: what the filter removes,
    summed over all orders.
    """
    spark = population.sparkSession
    population = stored(population, "population")
    fails = failing_ids(population, failing)
    parts = stored(population.select("part").distinct(), "parts")
    names = sorted(failing)
    folder = scratch_dir(spark, "filter-sets")
    sets = list(chain.from_iterable(combinations(names, size) for size in range(len(names) + 1)))

    def count(number: int) -> str:
        path = f"{folder}/{number}"
        later = tuple(name for name in names if name not in sets[number])
        after_set(population, parts, fails, sets[number], later).write.parquet(path)
        return path

    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        counted = spark.read.parquet(*pool.map(count, range(len(sets))))

    # An order meets a set and then a filter as often as the rest on either side can be arranged.
    orders = {set_name(s): factorial(len(s)) * factorial(max(len(names) - len(s) - 1, 0)) for s in sets}
    met = F.coalesce(*[F.when(F.col("earlier") == name, F.lit(times)) for name, times in orders.items()])
    alone = F.col("earlier") == F.array_join(F.array_except(F.array(*map(F.lit, names)), F.array("filter")), ",")
    totals = counted.where("filter IS NOT NULL").groupBy("part", "filter").agg(
        F.sum(F.when(alone, F.col("removed")).otherwise(0)).alias("unique_fails"), F.sum(F.col("removed") * met).alias("shapley"))
    steps = spark.createDataFrame(
        [("".join(order), step + 1, order[step], set_name(order[:step]), set_name(order[:step + 1]))
         for order in permutations(names) for step in range(len(names))],
        "filter_order string, step int, filter string, earlier string, after string")
    kept = counted.where("filter IS NULL").select(F.col("part").alias("kept_part"), F.col("earlier").alias("kept_after"), "kept")
    totals = totals.withColumnsRenamed({"part": "total_part", "filter": "total_filter"})
    joined = (counted.drop("kept").join(steps, ["earlier", "filter"])
              .join(kept, (F.col("after") == F.col("kept_after")) & F.col("part").eqNullSafe(F.col("kept_part")))
              .join(totals, (F.col("filter") == F.col("total_filter")) & F.col("part").eqNullSafe(F.col("total_part"))))
    return joined.select("part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost",
                         "toxic_lost", "shapley")


WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def text_failures(text: Column) -> Column:
    """A struct that tells which of four filters a text fails.

    A: fewer than 100 words; B: less than 80 % of its words are distinct; C: more than 10 % capital letters (A-Z);
    D: holds any of the symbols ``#$%&*|``.
    """
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    chars = F.length(text).cast("long")
    capitals = chars - F.length(F.translate(text, string.ascii_uppercase, ""))
    # The outer transform over one element splits the text once, not once for each filter.
    return F.transform(F.array(words), lambda w: F.struct(
        (F.size(w) < 100).alias("A"), (100 * F.size(F.array_distinct(w)).cast("long") < 80 * F.size(w).cast("long")).alias("B"),
        (100 * capitals > 10 * chars).alias("C"), text.rlike("[#$%&*|]").alias("D")))[0]


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of documents (doc_id, text, lang) by language for five filters.

    The first four are those of ``text_failures``; E fails copies of a text that has a smaller doc_id.  ``labels``
    (doc_id, quality, toxic) tells good and toxic documents; of several labels for one id, any that says so counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row_id = F.struct("doc_id", F.xxhash64(text).alias("hash"), F.hash(text).alias("check"))
    facts = stored(docs.select(row_id.alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("fails")), "filter-facts")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    flagged = facts.select("id", "part", F.col("id.doc_id").alias("doc_id")).join(marks, "doc_id", "left")
    population = flagged.select("id", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    firsts = facts.groupBy("id.hash", "id.check").agg(F.min("id.doc_id").alias("doc_id")).select(F.struct("doc_id", "hash", "check").alias("id"))
    copies = facts.where("id.doc_id IS NOT NULL").select("id").join(firsts, "id", "left_anti")
    failing = {name: facts.where(f"fails.{name}") for name in "ABCD"} | {"E": copies}
    return audit_orders(population, failing)
