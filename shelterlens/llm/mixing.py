"""Mix sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed length. Each source gets
as many slots in the mixture as its target asks for, and every slot falls on a random output shard, so
the source counts of a shard are a multinomial draw given the totals. A slot's number is mapped
through a pseudorandom permutation of the source's block numbers (one permutation per pass over the
source), and the blocks are joined by number. No block is used again before all others of its source
were used, which keeps repeats even. Words keep the white space around them, so line breaks, tabs and
indentation stay, and the pieces of a document, end to end, are its text.

Everything runs as DataFrame operations. Null texts have no words and are never taken; a null source is
a source of its own; identical rows are interchangeable. The same input gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

SPACES = r"[\x20\x09-\x0D]+"
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SLOTS_PER_SHARD = 1 << 14
RUNS = 1024
ROUNDS = 24


def words(text: str) -> F.Column:
    """The words of a text: what lies between ASCII white space."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def spaced_words(text: str) -> F.Column:
    """The same words, each with the white space after it, the first one also with that before it."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPACED_WORD), F.lit(0))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS,
                   block: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: number, source_size, target, blocks, slots.

    Sources in binary order, null last, take the weights in turn and share the corpus size by them. No
    target exceeds ``most`` times its source; the excess goes to the others by weight. That level is
    found at once: with sources ordered by how soon they fill up, it is the largest of the levels that
    result when the first ones are full. These tables have one row per source."""
    by_name, by_fill = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    s = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("number", (F.row_number().over(by_name) - 1).cast("long"))
         .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most)))
    full = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    s = s.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
    blocks = F.ceil(F.col("source_size") / block)
    slots = F.when(F.col("source_size") > 0, F.least(F.round(F.col("target") * blocks / F.col("source_size")), blocks * int(most)))
    return s.select("source", "number", "source_size", "target", blocks.cast("long").alias("blocks"),
                    F.coalesce(slots, F.lit(0)).cast("long").alias("slots"))


def laid_out(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add number, run, row and start: where each document's words begin in its source's sequence.

    Running totals go in two steps, within hashed runs of a source and over the runs, so that a large
    source is spread over many tasks."""
    joined = docs.join(F.broadcast(targets.select(F.col("source").alias("__s"), "number")), F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
    joined = joined.withColumn("run", F.pmod(F.xxhash64(doc_id, "mark"), F.lit(RUNS)))
    order = Window.partitionBy("number", "run").orderBy(doc_id, "mark", "size")
    inside = joined.withColumn("row", F.row_number().over(order)).withColumn(
        "start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    runs = joined.groupBy("number", "run").agg(F.sum("size").alias("total"))
    over_runs = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.select("number", "run", (F.sum("total").over(over_runs) - F.col("total")).alias("base"))
    return inside.join(runs, ["number", "run"]).withColumn("start", F.col("start") + F.col("base")).drop("base")


def permuted(i, size, *key) -> F.Column:
    """A pseudorandom permutation of 0 to size - 1: in each round a number swaps places with its mirror
    image about a random point or stays, decided by one hashed bit that both share."""
    def swap(x, r):
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(r, *key, F.greatest(x, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), i, swap)


def drawn_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture as slots: shard, place (order within the shard), number (of the source), block.

    There are as many slots as the mixture has blocks, but Spark takes their size from the few rows of ``targets``.
    Joins with them name a merge join, or all slots would be broadcast."""
    chunk = 1 << 16
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / SLOTS_PER_SHARD), F.lit(1))
    chunks = (targets.withColumn("shards", shards).filter("slots > 0")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / chunk))))
              .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "chunk"))
    slots = chunks.withColumn("slot", F.explode(F.sequence(
        F.col("chunk") * chunk, F.least(F.col("chunk") * chunk + chunk, F.col("slots")) - 1)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "number", "slot")
    return slots.select(F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "slot"), "shards").alias("shard"),
                        place.alias("place"), "number",
                        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), turn).alias("block"))


def pieces(placed: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """One row for each block that a document has words in: block, skip (words before it), length."""
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    low, high = F.greatest(F.col("start"), F.col("block") * block), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    return (placed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
            .withColumn("skip", low - F.col("start")).withColumn("length", high - low))


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus itself: shard, place, source, doc_id, part (order of the pieces in a block), text.
    ``docs`` has doc_id, text, source. A slot's pieces, in order, make up one block of words."""
    split = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("mark"), F.size(spaced_words("text")).cast("long").alias("size"))
    targets = stored(source_targets(split.select("source", "size")), "targets")
    parts = pieces(laid_out(split, targets).withColumn("words", spaced_words("text")).drop("text")).select(
        "number", "block", "source", "doc_id", (F.col("start") + F.col("skip")).alias("part"),
        F.array_join(F.slice("words", F.col("skip").cast("int") + 1, F.col("length").cast("int")), "").alias("text"))
    return drawn_slots(targets, seed).hint("merge").join(parts, ["number", "block"]).select("shard", "place", "source", "doc_id", "part", "text")


def document_shares(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mixture takes from each document: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("mark"), F.size(words("text")).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sized), "targets")
    placed = laid_out(sized, targets)
    uses = drawn_slots(targets).groupBy("number", "block").agg(F.count("*").alias("uses"))
    taken = (pieces(placed).join(uses.hint("merge"), ["number", "block"]).groupBy("number", "run", "row")
             .agg(F.sum(F.col("uses") * F.col("length")).alias("taken")))
    return (placed.join(taken, ["number", "run", "row"], "left")
            .join(F.broadcast(targets.select("number", "source_size", "target")), "number")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
