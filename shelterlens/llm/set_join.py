"""Near duplicates by an exact Jaccard join of word n-gram sets.

Two texts are linked when their sets of word runs share at least ``percent`` of their union; links
make groups. The search skips work by relations between sets:

- Equal sets are found by hash and take part once.
- All runs have one order, and two linked sets share a run within a short prefix of it, so only the prefixes
  are indexed. The order begins with a fixed share of the runs, chosen by hash, from rare to frequent by exact
  counts over all sets. That share is half as long again as a prefix: most texts without near copies find
  enough runs there that no other text has, and leave the index altogether, however large the corpus is.
- Each set is first compared with one reference set that it shares index lists with. Sets that these links
  connect are in one group already and are skipped against each other, and known distances to a
  common reference rule out pairs by the triangle inequality. What is left of a large family is first joined by
  as few pairs as connect its candidates, so near copies cost about one comparison for each member.
- Within an index list, pairs are skipped when sizes or positions in the order show that too few runs can be
  shared, and then by comparing bitmaps: each set marks which of its hash cells hold an odd number of its runs,
  and two sets differ in at least as many runs as their bitmaps do in bits. A bitmap grows with its set, so few
  pairs pass that aren't linked. All these bounds are exact, and every pair that is left is verified on the full
  sets: no link is lost or invented.

Long lists are dealt out in blocks, so no task holds one as a whole. Null, empty and blank texts have
no runs and no links. Repeated rows are links of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import connected_components
from ..session import stored
from .batches import BLOCK_CHARS, bounded, map_texts, mixed
from .words import shingle_sets

CELL_BITS = 22
CELLS = 1 << CELL_BITS
SLICES = 64
BINS = 64
BLOCK_ROWS = 4096
BLOCK_BYTES = 1 << 24
FILTER_BITS = 23
LISTS_CARRIED = 64
SPARK_SEED = 42  # of Spark's xxhash64
LONGS, SHORTS = pa.list_(pa.int64()), pa.list_(pa.int16())


def cells(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def set_mark(runs: np.ndarray) -> int:
    """Hash of a whole set; equal sets have equal marks in every task."""
    return int.from_bytes(xxhash.xxh3_64_digest(runs.tobytes()), "big", signed=True)


def surveyed(docs: DataFrame, size: int) -> DataFrame:
    """One pass over all texts: per document doc_id, text_mark, mark (hash of its set) and n (runs in it), and besides
    these rows, with only slice and counts, how many texts of a task have a run of each hash cell. The counts only
    decide the order of runs, so each task's may stop at 255 to keep them small."""
    source = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id", F.xxhash64("text").alias("text_mark"))
    schema = T.StructType([T.StructField(*f) for f in (
        ("doc_id", source.schema["doc_id"].dataType), ("text_mark", T.LongType()), ("mark", T.LongType()), ("n", T.LongType()),
        ("slice", T.LongType()), ("counts", T.BinaryType()))])

    def count(batches):
        total, id_type = np.zeros(CELLS, np.int32), None
        for batch in batches:
            texts, id_type = batch.column(0).to_pylist(), batch.column(1).type
            for a, b in bounded(texts, 8 * BLOCK_CHARS):
                marks, sizes = [], []
                for c, d in bounded(texts[a:b]):
                    sets = list(shingle_sets(texts[a + c:a + d], size))
                    marks += map(set_mark, sets)
                    sizes += map(len, sets)
                    np.add.at(total, cells(np.concatenate(sets)), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.nulls(b - a, pa.int64()), pa.nulls(b - a, pa.binary())], names=schema.names)
        if total.any():
            counts = [p.tobytes() for p in np.split(np.minimum(total, 255).astype(np.uint8), SLICES)]
            yield pa.RecordBatch.from_arrays([pa.nulls(SLICES, id_type), *[pa.nulls(SLICES, pa.int64())] * 3,
                                              pa.array(range(SLICES), pa.int64()), pa.array(counts, pa.binary())], names=schema.names)

    return source.mapInArrow(count, schema)


def frequencies(survey: DataFrame) -> np.ndarray:
    """About how many texts have a run of each hash cell; ``CELLS`` numbers however large the corpus is."""
    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*[c.to_pylist() for c in batch.columns]):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        parts = [np.minimum(t, 65535).astype(np.uint16).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    counts = survey.filter("slice is not null").select("slice", "counts")
    out = np.zeros((SLICES, CELLS // SLICES), np.uint16)
    for k, total in counts.repartition("slice").mapInArrow(add, "slice long, counts binary").collect():
        out[k] = np.frombuffer(total, np.uint16)
    return out.ravel()


def odd_cells(runs: np.ndarray) -> bytes:
    """A bitmap of the hash cells with an odd number of a set's runs, of two to four cells for each run."""
    cells = max(64, 1 << (2 * len(runs)).bit_length())
    return np.packbits(np.bincount((runs & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1, bitorder="little").tobytes()


class Bitmaps:
    """Bitmaps of different lengths, compared at the length of the shorter one: the halves of a longer one are folded."""

    def __init__(self, bitmaps: list[bytes]):
        self.length = np.array([len(b) for b in bitmaps], np.int64)
        self.folded = {}
        for length in np.unique(self.length):
            at = np.flatnonzero(self.length >= length)
            rows = [np.bitwise_xor.reduce(np.frombuffer(bitmaps[k], np.uint64).reshape(-1, length // 8), axis=0) for k in at]
            self.folded[length] = np.searchsorted(at, np.arange(len(bitmaps))), np.stack(rows)

    def difference(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of bits in which the bitmaps i and j differ."""
        out, shorter = np.zeros(len(i), np.int64), np.minimum(self.length[i], self.length[j])
        for length in np.unique(shorter):
            place, rows = self.folded[length]
            same = np.flatnonzero(shorter == length)
            for part in np.array_split(same, len(same) * length // BLOCK_BYTES + 1):
                out[part] = np.bitwise_count(rows[place[i[part]]] ^ rows[place[j[part]]]).sum(axis=1, dtype=np.int64)
        return out


def indexed(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per text with a prefix: mark, n, first (how many of its runs are in the share that comes first in the order),
    prefix (these, and where they are too few for the threshold the next ones), bins (how many of its runs fall in each
    of ``BINS`` hash bins) and bits (its bitmap). ``counts`` has the frequency of each hash cell."""
    limit = np.uint64(min(3 * (100 - percent) * (1 << 64) // 200, 1 << 64) - 1)
    counts = docs.sparkSession.sparkContext.broadcast(counts)

    def run(texts):
        marks, sizes, firsts, prefixes, bins, bits = [], [], [], [], [], []
        for runs in shingle_sets(texts, size):
            n = len(runs)
            marks.append(set_mark(runs))
            sizes.append(n)
            keep = n + percent * n // -100 + 1 if n * (100 - percent) >= percent else 0
            early = mixed(runs) <= limit
            first, later = runs[early], runs[~early]
            if keep > len(first):
                first = np.concatenate([first, later[np.lexsort((later, counts.value[cells(later)]))[:keep - len(first)]]])
            firsts.append(int(early.sum()))
            prefixes.append(first.view(np.int64) if keep else runs[:0].view(np.int64))
            bins.append(np.minimum(np.bincount((runs % np.uint64(BINS)).astype(np.int64), minlength=BINS), 32767).astype(np.int16))
            bits.append(odd_cells(runs) if len(prefixes[-1]) else b"")
        return [pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()), pa.array(prefixes, LONGS), pa.array(bins, SHORTS), pa.array(bits, pa.binary())]

    fields = [T.StructField("mark", T.LongType()), T.StructField("n", T.LongType()), T.StructField("first", T.LongType()), T.StructField("prefix", T.ArrayType(T.LongType())),
              T.StructField("bins", T.ArrayType(T.ShortType())), T.StructField("bits", T.BinaryType())]
    return map_texts(docs, ["text"], fields, run, []).filter(F.size("prefix") > 0)


def prefix_places(sets: DataFrame, percent: int) -> DataFrame:
    """(mark, n, place, list): the runs in the prefix of each set that other sets have too, with their places in the order."""
    runs = sets.select("mark", "n", "first", F.posexplode("prefix").alias("at", "list"))
    # Counting in a window moves the runs once, where counts that are joined back would move them twice.
    runs = runs.withColumn("sets", F.count("*").over(Window.partitionBy("list"))).filter("sets > 1")
    early = F.col("at") < F.col("first")
    order = Window.partitionBy("mark").orderBy(~early, F.when(early, F.col("sets")), F.when(early, F.col("list")), "at")
    # Runs that no other set has are not in the rows; they come before the others of their set.
    alone = F.col("first") - F.sum(early.cast("long")).over(Window.partitionBy("mark"))
    place = F.when(early, alone + F.row_number().over(order) - 1).otherwise(F.col("at")).cast("int")
    keep = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return runs.withColumn("place", place).filter(F.col("place") < keep).select("mark", "n", "place", "list")


def needed_overlap(a, b, percent: int):
    """Least number of shared runs of two linked sets of sizes a and b."""
    return -(-(a + b) * percent // (100 + percent))


class Forest:
    """Which entries of a list are connected by the pairs chosen so far. Vectors hold the tree of every entry."""

    def __init__(self, groups: np.ndarray):
        self.tree = np.unique(groups, return_inverse=True)[1]

    def joined(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which of the pairs (i, j) connect two trees, taken one after another."""
        parent, chosen = {}, []

        def root(x):
            while (above := parent.get(x, x)) != x:
                x = above
            return x

        for a, b in zip(self.tree[i].tolist(), self.tree[j].tolist()):
            a, b = root(a), root(b)
            chosen.append(a != b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if parent:
            roots = np.arange(self.tree.max() + 1)
            roots[list(parent)] = [root(x) for x in parent]
            self.tree = roots[self.tree]
        return np.array(chosen, bool)


def list_pairs(entries: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) within index lists that no bound rules out: ``every`` such pair, or of the likely links only as many
    as connect the same sets within a list, which is fewer than it has entries. ``entries`` has list, low, high, block, mark, n,
    place, bits, group (sets known to be connected), reference, distance (to the reference, or null) and lists (some of
    the lists that hold the set, the lowest first, or null). Near copies meet in many lists; their pair is left to the
    lowest of these, and comes again only where ``lists`` does not reach that far."""
    near = 1 - percent / 100

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key = np.stack([table.column(c).to_numpy() for c in ("list", "low", "high")])
            last = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last list may go on in the next batch
            held = table.slice(cut)
            yield pairs(table.slice(0, cut), key[:, :cut])
        if held is not None:
            yield pairs(held, np.stack([held.column(c).to_numpy() for c in ("list", "low", "high")]))

    def pairs(table, key):
        block, mark, n, place, group, reference = (
            table.column(c).to_numpy() for c in ("block", "mark", "n", "place", "group", "reference"))
        distance = table.column("distance").to_numpy().astype(float)
        bits = Bitmaps(table.column("bits").to_pylist())
        lists = [frozenset(x or ()) for x in table.column("lists").to_pylist()]
        found, at, step, forest = set(), np.arange(len(mark)), 1, Forest(group)
        while len(at := at[at + step < len(mark)]):
            at = at[(key[:, at] == key[:, at + step]).all(axis=0)]
            i, j = at, at + step
            needed = needed_overlap(n[i], n[j], percent)
            with np.errstate(invalid="ignore"):
                apart = (reference[i] == reference[j]) & (abs(distance[i] - distance[j]) > near + 1e-9)
            keep = (~apart & (forest.tree[i] != forest.tree[j]) & (reference[i] != mark[j]) & (reference[j] != mark[i]) & (mark[i] != mark[j])
                    & ((block[i] != block[j]) | (key[1, i] == key[2, i])) & (np.minimum(n[i], n[j]) >= needed)
                    & (np.minimum(n[i] - place[i], n[j] - place[j]) >= needed - np.minimum(place[i], place[j])))
            i, j, needed = i[keep], j[keep], needed[keep]
            differing, allowed = bits.difference(i, j), n[i] + n[j] - 2 * needed
            keep = differing <= allowed
            if not every:  # runs that share a cell hide each other; with them counted in, nearly all pairs that pass are links
                cells = 8 * np.minimum(bits.length[i], bits.length[j])
                likely = keep & (-cells / 2 * np.log1p(-np.minimum(2 * differing / cells, 0.99)) < allowed + 0.5)
                keep[likely] = forest.joined(i[likely], j[likely])
            i, j = i[keep], j[keep]
            if every:
                keep = np.array([min(lists[a] & lists[b], default=at) >= at for a, b, at in zip(i.tolist(), j.tolist(), key[0, i].tolist())], bool)
                i, j = i[keep], j[keep]
            found.update(zip(np.minimum(mark[i], mark[j]).tolist(), np.maximum(mark[i], mark[j]).tolist()))
            step += 1
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return entries.mapInArrow(run, "a long, b long")


def wanted_cells(marks: DataFrame) -> np.ndarray:
    """A bit for each low part of a text's mark that occurs in ``marks``; ``FILTER_BITS`` fixes the size."""
    cell = F.pmod("text_mark", F.lit(1 << FILTER_BITS)) + 1
    parts = marks.groupBy(F.bitmap_bucket_number(cell)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell))).collect()
    bits = np.zeros((max(1 << FILTER_BITS >> 15, 1), 1 << 12), np.uint8)
    for k, part in parts:
        bits[k - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def compared(pairs: DataFrame, docs: DataFrame, owners: DataFrame, size: int) -> DataFrame:
    """(a, b, shared): the number of common runs of each pair of sets. Only texts that occur in pairs are cut into
    runs again, one for each set; a filter of fixed size passes over the others, so their texts never move."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
    wanted = stored(owners.join(wanted, "mark").select("mark", "owner.*"), "wanted")
    bits = docs.sparkSession.sparkContext.broadcast(wanted_cells(wanted))

    def run(texts):
        cell = np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass"), SPARK_SEED) for t in texts], np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
        hit = np.flatnonzero(bits.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1)
        out = [None] * len(texts)
        for i, runs in zip(hit, shingle_sets([texts[i] for i in hit], size)):
            out[i] = runs.view(np.int64)
        return [pa.array(out, LONGS)]

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_mark"))
    cut = map_texts(texts, ["text"], [T.StructField("runs", T.ArrayType(T.LongType()))], run, ["doc_id", "text_mark"]).filter("runs is not null")
    own = wanted.select("mark", F.col("doc_id").alias("__id"), F.col("text_mark").alias("__mark"))
    sets = cut.join(own, (F.col("text_mark") == F.col("__mark")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    sets = sets.select("mark", "runs").dropDuplicates(["mark"])  # both sides below read the same shuffle of it
    return (pairs.join(sets.select(F.col("mark").alias("a"), F.col("runs").alias("x")), "a")
            .join(sets.select(F.col("mark").alias("b"), F.col("runs").alias("y")), "b")
            .select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("shared")))


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, text_mark, n_shingles, group (null without runs) and component_id (the smallest doc_id of the group)
    for every row of ``docs`` (doc_id, text)."""
    survey = stored(surveyed(docs, size), "survey")
    index = survey.filter("slice is null").select("doc_id", "text_mark", "mark", "n")
    owners = index.filter("n > 0").groupBy("mark").agg(F.min(F.struct("doc_id", "text_mark")).alias("owner"))
    sets = stored(indexed(docs, frequencies(survey), size, percent).dropDuplicates(["mark"]), "distinct")

    places = stored(prefix_places(sets, percent), "places")
    # Near copies share many runs; of lists with the same members one is enough.
    lists = places.groupBy("list").agg(F.count("*").alias("length"), F.bit_xor(F.xxhash64("mark")).alias("members"))
    lists = stored(lists.filter("length > 1").groupBy("length", "members").agg(
        F.min("list").alias("list"), F.count("*").alias("lists")).drop("members"), "lists")
    entries = stored(places.join(lists, "list"), "entries")

    # One reference for each set. Every list is headed by the set that shares most with others, which is close
    # to the text that a family of copies was made from; a set refers to the head that it meets most often.
    weights = entries.groupBy("mark").agg(F.sum(F.col("length") * F.col("lists")).alias("weight"))
    heads = entries.join(weights, "mark").groupBy("list").agg(F.max(F.struct("weight", "mark"))["mark"].alias("reference"))
    met = entries.join(heads, "list").groupBy("mark", "reference").agg(F.sum("lists").alias("times"))
    reference = met.groupBy("mark").agg(F.max(F.struct("times", "reference"))["reference"].alias("reference"))
    both = (sets.select("mark", "n", "bins", "bits").join(reference, "mark")
            .join(sets.select(F.col("mark").alias("reference"), F.col("n").alias("m"), F.col("bins").alias("other")), "reference"))
    apart = F.aggregate(F.zip_with("bins", "other", lambda x, y: F.abs(x.cast("int") - y.cast("int"))), F.lit(0), lambda s, x: s + x)
    both = stored(both.select("mark", "n", "bits", "reference", "m", apart.alias("apart")), "references")
    # Twice the threshold's distance still helps to rule out pairs by the triangle inequality.
    promising = both.filter((F.col("mark") != F.col("reference")) & (F.col("apart") * 100 <= (F.col("n") + F.col("m")) * 2 * (100 - percent)))
    first = stored(compared(promising.select(F.col("mark").alias("a"), F.col("reference").alias("b")), docs, owners, size)
                   .join(promising.select(F.col("mark").alias("a"), "n", "m"), "a"), "first")
    union = F.col("n") + F.col("m") - F.col("shared")
    linked = F.col("shared") * 100 >= union * percent
    distances = first.select(F.col("a").alias("mark"), (1 - F.col("shared") / union).alias("distance"))

    blocks = F.ceil(F.col("length") / BLOCK_ROWS)
    dealt = (entries.select("list", "mark", "place", blocks.alias("blocks"), F.pmod(F.xxhash64("mark"), blocks).alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "mark", "place"))
    sizes = sets.select("mark", "n")
    links = first.filter(linked).select("a", "b")
    # Pairs that connect the same sets are as good as all of them if they turn out to be links. Only in lists where one
    # did not is every pair compared that is still apart.
    for every in (False, True):
        joined = connected_components(links, "a", "b").withColumnRenamed("vertex", "mark")
        known = both.join(distances, "mark", "left").join(joined, "mark", "left").select(
            "mark", "n", "bits", "reference", F.coalesce("component", "mark").alias("group"),
            F.when(F.col("mark") == F.col("reference"), 0.0).otherwise(F.col("distance")).alias("distance"))
        if every:
            held = dealt.groupBy("mark").agg(F.slice(F.array_sort(F.collect_set("list")), 1, LISTS_CARRIED).alias("lists"))
            known = known.join(held, "mark")
        else:
            known = known.withColumn("lists", F.lit(None).cast("array<long>"))
        rows = dealt.join(known, "mark").repartition("list", "low", "high").sortWithinPartitions("list", "low", "high", "mark")
        rest = stored(list_pairs(rows, percent, every).distinct(), "pairs")
        more = (compared(rest, docs, owners, size).join(sizes.withColumnRenamed("mark", "a"), "a")
                .join(sizes.select(F.col("mark").alias("b"), F.col("n").alias("m")), "b"))
        more = stored(more.select("a", "b", linked.alias("linked")), "compared")
        links = links.unionByName(more.filter("linked").select("a", "b"))
        failed = more.filter("not linked").select(F.explode(F.array("a", "b")).alias("mark")).distinct()
        dealt = dealt.join(entries.join(failed, "mark", "left_semi").select("list").distinct(), "list", "left_semi")

    groups = connected_components(links, "a", "b").withColumnRenamed("vertex", "mark")
    owned = owners.join(groups, "mark", "left").select("mark", F.coalesce("component", "mark").alias("component"), F.col("owner.doc_id").alias("smallest"))
    smallest = owned.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = owned.join(smallest, "component").select("mark", F.col("component").alias("group"), "component_id")
    return (index.join(named, (index["mark"] == named["mark"]) & (index["n"] > 0), "left")
            .select("doc_id", "text_mark", F.col("n").alias("n_shingles"), "group", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays, and so do all
    rows without words. ``docs`` needs doc_id and text and keeps its columns."""
    groups = near_duplicates(docs.select("doc_id", "text"), size, percent)
    rows = groups.filter("group is not null").groupBy("group", "doc_id", "text_mark").count()
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_mark", "count")).alias("first"))
    blank = groups.filter("group is null").select("doc_id", "text_mark").distinct().withColumn("count", F.lit(1))
    kept = stored(first.select("first.doc_id", "first.text_mark", "first.count").unionByName(blank), "kept")
    kept = kept.withColumnRenamed("doc_id", "__id")
    same = docs["doc_id"].eqNullSafe(kept["__id"]) & (F.xxhash64(docs["text"]) == kept["text_mark"])
    again = docs.join(kept.filter("count > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(kept.filter("count = 1"), same, "left_semi").unionByName(again)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
