"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here.

All texts are invented for these tests, among them odd ones: null, empty, blank, very long, repeated.
"""

import collections
import hashlib
import math
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelterlens.llm import (benchmark_leaks, chat, edit_fingerprint, language, language_model, mixing, private_data, quality,
                             set_join, templates, urls)

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=1 + i % 6)) for i in range(300)]
ODD = [None, "", " \n\t", "one", "One two", "one two three", "é ß 漢字 😀 x", "a" * 40000, "go " * 9000]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text): prose with exact and near copies, then the odd texts, some ids twice or null."""
    r = random.Random(5)
    texts = [" ".join(r.choices(WORDS, k=r.randrange(5, 120))) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        texts += [text, " ".join([*words[:-1], "changed"]), " ".join([*words, "more", "words"])]
    texts += ODD + ODD[:4]
    return [*enumerate(texts), (3, "a repeated id"), (3, "a repeated id"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def split(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_set_join_finds_all_groups(docs, rows, size, percent):
    sets = []
    for _, text in rows:
        w = split(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(x for x in (least.get(g), doc_id, math.inf) if x is not None)
    want = sorted((str(d), len(s), str(None if least[g] == math.inf else least[g])) for (d, _), s, g in zip(rows, sets, group))
    got = set_join.near_duplicates(docs, size, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want


def test_large_family_takes_few_comparisons(spark, monkeypatch):
    r = random.Random(11)
    base, rows = r.choices(WORDS, k=200), []
    for i in range(400):  # copies with few to many changed words, so that some link only to others than the original
        words = list(base)
        for _ in range(r.randrange(1, 9)):
            words[r.randrange(200)] = f"w{r.random()}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k:k + 3]) for k in range(198)} for w in (t.split() for _, t in rows)]
    group = list(range(400))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    pairs, stored = [], set_join.stored
    monkeypatch.setattr(set_join, "stored", lambda df, name: (pairs.append(stored(df, name)) or pairs[-1]) if name == "pairs" else stored(df, name))
    got = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert sum(p.count() for p in pairs) < 3 * len(rows)


def test_a_pair_leaves_one_of_its_lists():
    """Two made-up sets that meet in three lists, each in its own batch, are named as a pair once."""
    class Frame:
        def mapInArrow(self, run, schema):
            self.run = run
            return self

        distinct = lambda self: self

    full = np.arange(100, dtype=np.uint64)
    rows = [[{"list": k, "low": 0, "high": 0, "block": 0, "mark": m, "n": 100, "place": 0, "bits": set_join.odd_cells(full), "group": m,
              "reference": -m, "distance": math.nan, "lists": [5, 6, 7]} for m in (1, 2)] for k in (5, 6, 7)]
    pairs = set_join.list_pairs(Frame(), 90, True).run(pa.RecordBatch.from_pylist(r) for r in rows)
    assert [p for batch in pairs for p in batch.to_pylist()] == [{"a": 1, "b": 2}]


def test_runs_are_moved_once_to_be_counted(spark):
    sets = spark.createDataFrame([(1, 9, 2, [5, 6]), (2, 9, 2, [5, 7])], "mark long, n long, first long, prefix array<long>")
    places = set_join.prefix_places(sets, 80)
    assert sorted(map(tuple, places.collect())) == [(1, 9, 1, 5), (2, 9, 1, 5)]
    assert places._jdf.queryExecution().sparkPlan().toString().count("posexplode") == 1


def test_one_document_of_each_group_stays(docs):
    kept = set_join.one_of_each_group(docs)
    again = set_join.near_duplicates(kept).filter("group is not null")
    assert again.count() == again.select("group").distinct().count()
    assert kept.filter("doc_id = 3 and text = 'a repeated id'").count() == 1
    assert kept.columns == docs.columns


def test_known_forms_of_personal_data(spark):
    texts = ["mail a.b+c@x-y.org, d@e.fr_g@h.de", "10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 or 4111-1111-1111-1112",
             "+1 (407) 555-7710. +12 3", "é😀 +49 170 1234567 😀 a@b.c", "1" * 30000, "a" * 30000 + "@", None, ""]
    want = [["email:5:18", "email:20:26", "email:26:33"], ["ip:0:10", "ip:30:37", "ip:38:45"], ["card:0:19"], ["phone:0:17"], ["phone:3:18", "email:21:26"]]
    found = private_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r[0]: r[1] for r in found.select("doc_id", private_data.listed(F.col("known"))).collect()}
    assert [got[i].split(",") for i in range(5)] == want
    assert [got[i] for i in range(5, 9)] == [""] * 4


def test_labels_lead_to_unseen_identifiers_and_are_redacted(spark):
    rows = [(i, f"call me, phone: +1 (407) 555-{7000 + i} thanks") for i in range(12)] + [(50, "phone: 0407 555 771 thanks"), (51, "order: 0407 555 771")]
    clean = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[50] == "phone: [phone] thanks"
    assert clean[51] == "order: 0407 555 771"
    assert clean[3] == "call me, phone: [phone] thanks"


def test_prose_and_table_cells_lead_to_unseen_identifiers(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"Please call me at +1 (407) 555-{7000 + i}. The +1 (407) 555-{8000 + i} is old. | mail | m{i}@x.org | {i}") for i in range(12)]
    rows += [(50, "Please call me at 555-0182."), (51, "| mail | m.x at y 55512 | mail | box77123 |"), (52, "The 5550182 birds. " + "The end. " * 40), (53, "sold 5550182")]
    clean = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[50] == "Please call me at [phone]."
    assert clean[51] == "| mail | m.x at y 55512 | mail | [email] |"
    assert clean[52] == rows[-2][1]
    assert clean[53] == "sold 5550182"


def test_trusted_values_make_new_labels_known(spark):
    # Made-up numbers: "mobile:" never has one of known form, but shares some with "phone:".
    rows = [(i, f"phone: +1 (407) 555-{7000 + i}") for i in range(40)] + [(100 + i, f"phone: 0407 555 {700 + i}") for i in range(12)]
    rows += [(200 + i, f"mobile: 0407 555 {700 + i}") for i in range(12)] + [(300, "mobile: 0499 123 456")]
    rows += [(400 + i, f"order: 0333 555 {700 + i}") for i in range(12)]
    clean = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[300] == clean[205] == "mobile: [phone]"
    assert clean[405] == "order: 0333 555 705"


def test_language_model_equals_its_formula(docs, rows):
    marked = docs.withColumn("trained", F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True)))
    streams = [(d, d is None or d % 4 != 0, [*split(t), None]) for d, t in rows]
    single, pairs = collections.Counter(), collections.Counter()
    for _, trained, w in streams:
        if trained:
            single.update(w)
            pairs.update(zip([0, *w], w))
    total = sum(single.values())
    share = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    m = language_model.BACKOFF
    context = lambda v: single[None] if v == 0 else single[v]
    want = sorted((str(d), len(w), sum(math.log10(share(x)) for x in w),
                   sum(math.log10((pairs[v, x] + m * share(x)) / (context(v) + m)) for v, x in zip([0, *w], w))) for d, _, w in streams)
    got = sorted((str(r.doc_id), r.n_tokens, r.base_score, r.score) for r in language_model.scores(marked).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(g[2] == pytest.approx(w[2], rel=1e-9) and abs(g[3] - w[3]) < 1e-3 * w[1] for g, w in zip(got, want))


def test_shards_are_answered_in_little_memory():
    """Two shards of made-up words: all arrays together take less than 120 bytes for each word of one shard."""
    size, r = 1_600_000, np.random.default_rng(5)
    none = np.zeros(0, np.uint64)
    totals = language_model.Totals(size, size, 9, none, none.astype(np.int64), none, none.astype(np.int64))

    def shard(k):
        words = np.sort(r.integers(0, 1 << 63, size // 4, np.uint64))
        row = {"target": k, "shard": k, "chunk": 1, "words": language_model.planes(words), "counts": np.full(len(words), 4, np.uint32).tobytes(),
               "contexts": r.integers(0, 1 << 32, size, np.uint32).tobytes(), "texts": r.integers(0, 999, size).astype(np.uint16).tobytes()}
        return pa.RecordBatch.from_pylist([row])

    tracemalloc.start()
    try:
        sums = [batch.num_rows for batch in language_model.answer(SimpleNamespace(value=totals))(map(shard, range(2)))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sums == [1, 1]
    assert peak < 120 * size


def test_benchmark_items_are_found_within_the_edit_budget(spark):
    r = random.Random(8)
    draw = lambda n: "".join(r.choices("abcdefghijkl mno", k=n))
    items = [draw(n) for n in (60, 130, 240)]
    texts = []
    for k in range(30):
        text = list(items[k % 3])
        for _ in range(int(len(text) * benchmark_leaks.EDIT_SHARE)):
            at = r.randrange(len(text))
            text[at:at + r.randrange(2)] = r.choice(["", "x", "y"])
        texts.append(draw(r.randrange(300)) + "".join(text).upper() + draw(r.randrange(300)))
    clean = [None, "", *[draw(500) for _ in range(10)]]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string").withColumn("passages", F.lit("clashing name"))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "tiny")], "item_id long, text string")
    found = {x.doc_id: [p.item_id for p in x.passages] for x in benchmark_leaks.with_passages(docs, benchmark).collect()}
    assert found == {i: [i % 3] if i < 30 else [] for i in range(42)}
    assert benchmark_leaks.without_leaks(docs.drop("passages"), benchmark).count() == 12


def test_mixture_meets_targets_and_repeats_no_text_too_often(spark):
    r = random.Random(2)
    rows = [(i, r.choice(["a", "a", "a", "b", "c", None]), " ".join(r.choices(WORDS, k=r.randrange(0, 400)))) for i in range(400)] + [(1, "a", None), (1, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = collections.Counter()
    for _, source, text in rows:
        sizes[source] += len(split(text))
    mixed = mixing.mixture(docs).collect()
    taken, by_doc = collections.Counter(), collections.Counter()
    for x in mixed:
        taken[x.source] += len(x.text.split())
        by_doc[x.doc_id] += len(x.text.split())
    weights, targets, open_ = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, ["a", "b", "c", None]
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] if full else level * weights[s] for s in full or open_}
        open_ = [s for s in open_ if s not in targets]
    assert all(abs(taken[s] - t) <= 0.03 * t + 2 * mixing.BLOCK_WORDS for s, t in targets.items())
    assert all(by_doc[d] <= 3 * len(split(t)) for d, _, t in rows[:400] if d != 1)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mixture(docs.repartition(5)).collect()))


def test_mixture_keeps_white_space(spark):
    texts = ["\n  def f(x):\n\t\treturn x\r\n\n", " | a | b |\n" * 200, "one", "é\xa0ß\n\n漢字 ", " \n", ""]
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    pieces = {(x.doc_id, x.part): x.text for x in mixing.mixture(docs).collect()}
    got = ["".join(pieces[k] for k in sorted(pieces) if k[0] == i) for i in range(len(texts))]
    assert got == [*texts[:4], "", ""]
    sizes = docs.select(F.size(mixing.words("text")), F.size(mixing.spaced_words("text"))).collect()
    assert all(a == b for a, b in sizes)


def test_classifiers_on_held_out_rows(spark):
    r = random.Random(4)
    good = [" ".join(r.choices(WORDS, k=80)) + "." for _ in range(150)]
    bad = ["### ".join(r.choices(WORDS, k=80)).upper() for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    assert all(0 <= x.score <= 1 for x in scored)
    assert sum(x.predicted == (x.doc_id < 150) for x in scored if x.doc_id < 300) >= 295
    assert {x.score for x in quality.score(docs, quality.train(docs, labels.filter("quality = 2"))).collect()} == {0.5}

    german, english = ["der", "und", "nicht", "schön", "zwölf"], ["the", "and", "with", "thing", "wholly"]
    rows = [(i, " ".join(r.choices(german if i % 2 else english, k=30)), "de" if i % 2 else "en") for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(known.filter("doc_id < 100"))
    told = language.identify(known.filter("doc_id >= 100").drop("lang"), model).collect()
    assert all(x.lang_pred == ("de" if x.doc_id % 2 else "en") for x in told)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(x.lang_pred, x.score) for x in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert {x.lang_pred for x in language.identify(odd, language.train(known.filter("doc_id < 0"))).collect()} == {"und"}


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    texts = ["</s>[INST] ok [/INST]", "plain", "back\\slash \\[INST]", " spaced ", None, "", "[/ROLE] [TEXT] <s>", "x" * 50000]
    rows = [(c, t, ["user", "assistant", "system", None, "tool [TEXT] x"][(c + t) % 5], texts[(c * 3 + t) % 8]) for c in range(9) for t in range(1 + c * 2)]
    got = chat.summaries(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert len(got) == 9
    for x in got:
        turns = [(r or "", t or "") for c, _, r, t in rows if c == x.conv_id]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (x.n_turns, x.turns_sha256, x.loss_chars, x.loss_sha256) == (
            len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt))


def test_templates_fold_constants_and_refuse_the_rest():
    tree = templates.parse("a{{ 'b' + 'c' | upper }}{% if 'x' == 'x' %}d{% else %}e{% endif %}", chat.FILTERS)
    assert tree == [("text", "abCd")]
    render = templates.compile_template("{% for t in ts %}{% if not t.a == 'x' and t.b %}{{ t.b }}{% elif t.a %}-{% endif %}{% endfor %}", {})
    assert "".join(x for x, _ in render({"ts": [{"a": "y", "b": "1"}, {"a": "x", "b": "2"}, {"b": ""}]})) == "1-"
    for bad in ("{{ a.__class__() }}", "{{ open('f') }}", "{% import os %}", "{% for a in b %}", "{{ a | unknown }}", "{{ }}"):
        with pytest.raises(templates.TemplateError):
            templates.parse(bad, chat.FILTERS)


def test_fingerprints_follow_order_and_equality(spark, docs, rows):
    text = " ".join(random.Random(1).choices(WORDS, k=300))
    half = len(text) // 2
    pairs = spark.createDataFrame([(text, text), (text, text[:-30] + "x" * 30), (text, text[half:] + text[:half]), (text, " ".join(WORDS[::-1]))], "a string, b string")
    marked = edit_fingerprint.with_fingerprints(pairs, {"a": "x", "b": "y"}).select(edit_fingerprint.likeness("x", "y"))
    same, edited, moved, other = (r[0] for r in marked.collect())
    assert same == 1 > edited > moved > other
    prints = edit_fingerprint.with_fingerprints(docs, {"text": "mark"}).collect()
    by_text = collections.defaultdict(set)
    for x in prints:
        by_text[x.text or ""].add(x.mark)
    assert len(prints) == len(rows) and all(len(v) == 1 for v in by_text.values())


def test_blocks_pass_to_aliases_unless_one_is_allowed(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("bad.org", "/fine", "allow"), ("org", "/x", "block")], "rule_host string, rule_path string, verdict string")
    links = [("http://a.com/1", "http://b.com/1"), ("http://b.com/1", "http://WWW.bad.org/1"), ("http://c.com/", "http://bad.org/2"), ("http://c.com/", "http://bad.org/fine")]
    want = {"http://a.com/1": "block", "http://b.com/1": "block", "http://c.com/": "allow", "http://bad.org/2#x": "block", "http://bad.org/fine?q": "allow",
            "http://notbad.org/": "allow", "http://notbad.org/xy": "block", "no scheme": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*want, "http://a.com/1"])], "page_id long, url string, host string")
    got = urls.judge(pages, rules, spark.createDataFrame(links, "url string, target string")).collect()
    assert len(got) == len(want) + 1 and {x.url: x.verdict for x in got} == want
    html = spark.createDataFrame([("u", '<link href="https://c.org/" rel="canonical"><meta http-equiv="refresh" content="0; url=http://d.org/x">'), ("v", None)], "url string, html string")
    assert {tuple(x) for x in urls.declared_links(html).collect()} == {("u", "https://c.org/"), ("u", "http://d.org/x")}


def test_declared_links_are_resolved(spark):
    base = "https://a.org/x/y.html?q=1#f"
    want = {"http://b.org/1": "http://b.org/1", "//c.org/2": "https://c.org/2", "/new": "https://a.org/new", "z.html#top": "https://a.org/x/z.html",
            "../up?k=/v": "https://a.org/up?k=/v", "./here/": "https://a.org/x/here/", "?p=2": "https://a.org/x/y.html?p=2", "../../../far": "https://a.org/far"}
    html = "".join(f'<link rel="canonical" href="{link}"><p>' for link in [*want, "#only", "mailto:x@y.org"])
    rows = [(base, html), ("https://a.org", "<META http-equiv=refresh content='0; url=n'>"), ("no address", "<link rel=canonical href=/n>"), (base, None), (None, html)]
    got = urls.declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.target for r in got if r.url == base) == sorted(want.values())
    assert [r.target for r in got if r.url != base] == ["https://a.org/n"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert set_join.near_duplicates(docs).count() == 0
    assert private_data.redact(docs).count() == 0
    assert mixing.mixture(docs).count() == 0
    assert language_model.scores(docs.withColumn("trained", F.lit(True))).count() == 0
    assert language.identify(docs, language.train(docs)).count() == 0
    assert benchmark_leaks.with_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_slots_of_a_mixture_are_not_broadcast(spark):
    """A mixture has as many slots as blocks of words, whatever size Spark expects of them."""
    docs = spark.createDataFrame([(k, "a b c " * 200, "ab"[k % 2]) for k in range(20)], "doc_id long, text string, source string")
    plan = mixing.mixture(docs)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [number#" in plan and "BroadcastHashJoin [number#" not in plan
