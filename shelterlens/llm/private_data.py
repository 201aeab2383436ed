"""Personal data in texts: patterns of known form, and identifiers learnt from their context.

E-mail addresses, IP addresses, card and phone numbers have a form of their own and are found by
pattern and check digit. They also seed a bootstrapped search: the one to three words or marks before
and after them ("phone:", "call me at", "mobile |") become lexical patterns. Contexts and values form a
graph, on which confidence spreads from the seeds to contexts and from contexts to further values. Values
of other forms in a context of high confidence are personal data too, of the kind that it mostly carries.

Everything runs as DataFrame operations. Positions count code points, ends are exclusive. Null texts
count as empty and have no spans. Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

# Possessive quantifiers keep the matcher from recursing on long runs; the look-behinds keep it from
# trying again inside a run that it has just refused.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
SPAN = "struct<start:int,rank:int,end:int>"
# A value has five digits or an @. It may go on in groups of digits, and ends in a letter or digit.
IDENTIFIER = (r"(?<![\p{L}0-9@._%+()-])(?=[A-Za-z0-9._%+()-]*+@|[A-Za-z._%+()-]*+[0-9](?:[A-Za-z._%+()-]*+(?:\x20\(?)?+[0-9]){4})"
              r"[A-Za-z0-9@._%+()-]*[A-Za-z0-9](?:[.()-]?\x20\(?[0-9](?:[.()-]?[0-9])*+){0,6}+")
TOKEN = r"[\p{L}\p{N}_]++|[^\s\p{L}\p{N}_]"
NEAR = 120
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.5
PASSES = 3


def digits(c) -> F.Column:
    return F.regexp_replace(c, "[^0-9]", "")


def passes_luhn(number) -> F.Column:
    """Whether the digits of a card number satisfy their check digit."""
    n = F.length(number)

    def add(total, i):
        d = F.substring(number, n - i + 1, F.lit(1)).try_cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def valid(kind: str, match) -> F.Column:
    if kind == "ip":
        part = lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False))
        return F.forall(F.split(match, r"\."), part)
    if kind == "card":
        return F.length(digits(match)).between(14, 19) & passes_luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(10, 15)
    return F.lit(True)


def located(text, pattern: str) -> F.Column:
    """All matches with their positions: array of (start, match). What lies between the matches tells
    how far apart they are."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("out"))

    def step(state, pair):
        at = state["at"] + F.length(pair["between"])
        return F.struct((at + F.length(pair["found"])).alias("at"), F.concat(
            state["out"], F.array(F.struct(at.alias("start"), pair["found"].alias("match")))).alias("out"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["out"]).otherwise(start["out"])


def known_spans(text) -> F.Column:
    """Spans of known form, by start and then kind: array of (start, rank of the kind, end)."""
    some = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    number = F.rlike(text, F.lit("[0-9][0-9 .-]"))

    def of(rank: int, kind: str) -> F.Column:
        good = F.filter(located(text, PATTERNS[kind]), lambda m: valid(kind, m["match"]))
        spans = F.transform(good, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["match"])).alias("end")))
        return F.when(some.get(kind, number), spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    spans = [of(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*spans))


def tokens(text) -> F.Column:
    """Words and single marks, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def contexts(text, start, end) -> F.Column:
    """The runs of one to three tokens that end before ``start`` or begin at ``end``: array of (after, gram),
    the gram hashed. Marks alone say nothing about a value, so a run must have a letter."""
    before = F.reverse(tokens(F.substring(text, F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR)))))
    after = tokens(F.substring(text, end + 1, F.lit(NEAR)))

    def runs(near, is_after: bool) -> F.Column:
        a, b, c = (F.get(near, F.lit(i)) for i in range(3))
        found = [[a], [a, b], [a, b, c]] if is_after else [[a], [b, a], [c, b, a]]
        return F.array(*[F.when(F.rlike(F.concat(*run), F.lit(r"\p{L}")), F.struct(
            F.lit(is_after).alias("after"), F.xxhash64(*run).alias("gram"))) for run in found])

    return F.array_compact(F.concat(runs(before, False), runs(after, True)))


def values_in_context(text, spans) -> F.Column:
    """Known spans and other identifier-like values: array of (value, start, end, rank or null, contexts)."""
    def row(start, end, rank):
        value = F.lower(F.substring(text, start + 1, end - start))
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"), rank.alias("rank"), contexts(text, start, end).alias("contexts"))

    likely = F.rlike(text, F.lit("@|[0-9][^0-9]*+[0-9][^0-9]*+[0-9][^0-9]*+[0-9][^0-9]*+[0-9]"))
    others = F.filter(located(text, IDENTIFIER), lambda m: ~F.exists(
        spans, lambda s: (s["start"] < m["start"] + F.length(m["match"])) & (s["end"] > m["start"])))
    unknown = F.transform(others, lambda m: row(m["start"], m["start"] + F.length(m["match"]), F.lit(None).cast("int")))
    seeds = F.transform(spans, lambda s: row(s["start"], s["end"], s["rank"]))
    return F.when(likely, F.concat(seeds, unknown)).otherwise(seeds)


def occurrences(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, total): how often each of ``grams`` stands in the texts. Only contexts of several values are
    looked for, which are few, so they go to where the texts are."""
    split = texts.select(tokens(F.col("text")).alias("a"))
    rows = split.select(F.explode(F.arrays_zip(
        "a", F.slice("a", F.lit(2), F.size("a")).alias("b"), F.slice("a", F.lit(3), F.size("a")).alias("c"))).alias("t")).select("t.*")
    runs = F.array(F.xxhash64("a"), F.when(F.col("b").isNotNull(), F.xxhash64("a", "b")), F.when(F.col("c").isNotNull(), F.xxhash64("a", "b", "c")))
    return rows.select(F.explode(runs).alias("gram")).join(F.broadcast(grams), "gram").groupBy("gram").agg(F.count("*").alias("total"))


def trusted_contexts(values: DataFrame, texts: DataFrame) -> DataFrame:
    """(context, rank): contexts that mostly hold personal data, and the kind they mostly carry.

    ``values`` has context, value, rank. A context's confidence is the mean confidence of its distinct
    values, where every place without an identifier counts as a value of none, and two more are added for
    doubt; a value's is 1 for a seed and else that of its best context, whose kind it takes. Only contexts
    that are trusted so far pass confidence on, so a doubtful one can't raise itself. Values of high
    confidence support a context as seeds do, so one without any seed can be learnt. Repeated values count
    once, so one copied document makes no context."""
    pairs = values.groupBy("context", "value").agg(F.min("rank").alias("rank"), F.count("*").alias("places"))
    pairs = stored(pairs, "pairs")
    sizes = (pairs.groupBy("context").agg(F.count("*").alias("distinct"), F.sum("places").alias("places"))
             .filter(F.col("distinct") >= MIN_SEEDS).withColumn("gram", F.col("context.gram")))
    sizes = stored(sizes, "contexts")
    total = occurrences(texts, sizes.select("gram").distinct())
    empty = F.greatest(F.coalesce("total", F.lit(0)) - F.col("places"), F.lit(0))
    sizes = stored(sizes.join(total, "gram", "left").select("context", (F.col("distinct") + empty + 2).alias("size")), "sizes")
    pairs = pairs.join(sizes, "context")
    seeds = pairs.filter("rank is not null").withColumn("trust", F.lit(1.0))
    unknown, scored = pairs.filter("rank is null").drop("rank"), seeds
    for step in range(PASSES):
        kinds = scored.groupBy("context", "rank").agg(
            F.sum("trust").alias("weight"), F.count_if(F.col("trust") >= MIN_CONFIDENCE).alias("support"), F.first("size").alias("size"))
        trusted = (kinds.groupBy("context").agg(
            (F.sum("weight") / F.first("size")).alias("confidence"), F.sum("support").alias("support"),
            F.max(F.struct("weight", -F.col("rank")))["col2"].alias("negative"))
            .filter((F.col("support") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
            .select("context", "confidence", (-F.col("negative")).alias("rank")))
        trusted = stored(trusted, f"trusted-{step}")
        given = (unknown.join(trusted, "context").groupBy("value")
                 .agg(F.max(F.struct("confidence", -F.col("rank"))).alias("best"))
                 .select("value", F.col("best.confidence").alias("trust"), (-F.col("best.col2")).alias("rank")))
        scored = seeds.unionByName(unknown.join(given, "value"))
    return trusted


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, mark (hash of the text), known (spans of known form) and spans (those
    and the ones found by context)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("mark"), whole.alias("text")).withColumn("known", known_spans(F.col("text")))
    scanned = stored(scanned.select("doc_id", "mark", "known", values_in_context(F.col("text"), F.col("known")).alias("values")), "scanned")
    values = scanned.select("doc_id", "mark", F.inline("values")).withColumn("context", F.explode("contexts")).drop("contexts")
    trusted = trusted_contexts(values, docs.select(whole.alias("text")))
    more = (values.filter("rank is null").drop("rank").join(trusted, "context").groupBy("doc_id", "mark", "start", "end")
            .agg(F.max(F.struct("confidence", -F.col("rank")))["col2"].alias("negative"))
            .groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", (-F.col("negative")).alias("rank"), "end")).alias("more"))
            .select(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"), "more"))
    return (scanned.join(more, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("mark") == F.col("__mark")), "left")
            .select("doc_id", "mark", "known", F.when(F.col("more").isNull(), F.col("known"))
                    .otherwise(F.array_sort(F.concat("known", "more"))).alias("spans")))


def listed(spans) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text, spans) -> F.Column:
    """The text with each span (overlapping ones together) replaced by its kind in brackets."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, s):
        inside = s["start"] < state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], gap, F.get(names, s["rank"]))).alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in ``text``; all columns and rows stay. Only texts with spans
    are rewritten."""
    spans = stored(find(docs).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"), "spans").distinct(), "spans")
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__mark")), "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("spans")))
    return joined.select(*[clean.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def document_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind and a digest for spans of known form, and all spans."""
    found = find(spark.read.parquet(f"{base}/documents.parquet"))
    ranks = F.transform("known", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, r))).cast("long").alias(f"n_{k}") for r, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
