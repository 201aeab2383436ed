"""Tokens and embeddings against the tokenizer libraries, brute force and numpy, on small rows made here."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelterlens.llm import byte_pairs, token_links, whitening

# Invented texts: prose, other scripts, marks of the tokenizers, odd white space, very long and repeated ones.
LETTERS = [*"abcdeth", *"ÀéßΣςİǅ漢字กำ가각😀", "é", "‍", " ", "\xa0", "\x1c", "▁", "'s", "<|endoftext|>", "<s>", "</s>", "<0x41>", " ", " ", "  ", "\n", "\t"]
DRAWN = random.Random(3)
TEXTS = ["".join(DRAWN.choices(LETTERS, k=DRAWN.randrange(1, 60))) for _ in range(300)]
TEXTS += ["The cats' whiskers weren't there.", "a" * 30000, "go " * 9000, "0" * 3000, " x", "x ", " " * 500, "\n\n", "", None, "Twice", "Twice"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string").repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_and_decoded_texts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary(byte_pairs.VOCABULARY))
    library.no_truncation()
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    tokens = {r.doc_id: r.tokens for r in byte_pairs.with_tokens(docs).collect()}
    assert all(tokens[i] == ids for i, ids in want.items())
    marks = byte_pairs.digests(docs.withColumn("n_tokens", F.lit("a clashing name"))).collect()
    assert len(marks) == len(TEXTS) + 1
    for r in marks:
        if r.doc_id is not None:
            ids = want[r.doc_id]
            assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
            assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_new_words_of_a_text_are_cut_together():
    with open(vocabulary(byte_pairs.VOCABULARY), "rb") as file:
        coder = byte_pairs.BytePairs(file.read())
    library = Tokenizer.from_file(vocabulary(byte_pairs.VOCABULARY))
    library.no_truncation()
    calls, normalise = [], coder.normalise
    coder.normalise = lambda text: calls.append(text) or normalise(text)
    texts = [" ".join(f"word{k} isn't-{k}" for k in range(50)), "x\u00a0y \u00a0 \u2003z one", "e\u0301 \u0301a \u03a3\u03a3 \u0130 " + "long" * 30]
    for text in texts:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert text is not texts[0] or len(calls) == 1


def test_new_words_are_encoded_together(monkeypatch):
    """Made-up texts, one of which has a word that the pieces can't give back: all tokens are those of word by word."""
    contents = [open(vocabulary(n), "rb").read() for n in (token_links.BYTE_VOCABULARY, token_links.PIECE_VOCABULARY)]
    texts = ["", "two words", "a\u2581mark", "words  and\n\tlines", "\u00e9t\u00e9 \U0001f600 <0x41> </s>", "two more words"]
    single, together = token_links.TokenPair(*contents), token_links.TokenPair(*contents)
    want = [[single._word(w) for w in token_links.BETWEEN_WORDS.split(t)] if t else [] for t in texts]
    want = [[b"".join(w[k] for w in x) if None not in x else b"" for k in (0, 1)] for x in want]
    assert any(t and not w[0] for t, w in zip(texts, want))
    monkeypatch.setattr(together.known, "make", None)  # nothing is left to be looked up alone
    assert [[x.astype(np.int32).tobytes() for x in pair] for pair in together.encode_all(texts)] == want


def test_links_equal_brute_force(docs, monkeypatch):
    a, b = Tokenizer.from_file(vocabulary(token_links.BYTE_VOCABULARY)), sentencepiece.SentencePieceProcessor(model_file=vocabulary(token_links.PIECE_VOCABULARY))
    a.encode_special_tokens = True
    pair = token_links.TokenPair(*[open(vocabulary(n), "rb").read() for n in (token_links.BYTE_VOCABULARY, token_links.PIECE_VOCABULARY)])
    found, held = {}, collections.Counter()
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids, groups = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []], []
        joined = [b"".join(table[i] for i in x) for table, x in zip((pair.bytes_a, pair.bytes_b), ids)]
        if text and joined == [(" " + text).encode()] * 2:
            ends = [np.cumsum([len(table[i]) for i in x]) for table, x in zip((pair.bytes_a, pair.bytes_b), ids)]
            place = [0, 0]
            for cut in np.intersect1d(*ends):
                until = [int(np.searchsorted(e, cut)) + 1 for e in ends]
                groups.append([x[p:u] for x, p, u in zip(ids, place, until)])
                place = until
        links = collections.Counter()
        for x, y in groups:
            for i, times in collections.Counter(x).items():
                for j, more in collections.Counter(y).items():
                    links[i, j] += times * more
        held.update(links.keys())
        found[doc_id] = groups, links
    highest = collections.defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    want = {d: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(k.values()), sum(n for p, n in k.items() if held[p] == highest[p[0]]),
                sum(n * held[p] for p, n in k.items()), digest(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)) if g else "")
            for d, (g, k) in found.items()}
    for common in (token_links.COMMON_PAIRS, 20):  # with and without rare pairs
        monkeypatch.setattr(token_links, "COMMON_PAIRS", common)
        rows = token_links.with_link_counts(docs.withColumn("pairs", F.lit(1))).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows} == want


def test_wide_groups_are_counted_by_distinct_tokens(monkeypatch):
    r = np.random.default_rng(1)
    a, b = r.integers(0, 9, 400), r.integers(0, 9, 500)
    groups = np.array([20, 30, 399]), np.array([3, 400, 499]), np.array([0, 0, 1])
    plain = token_links.linked_pairs(a, b, *groups)
    monkeypatch.setattr(token_links, "WIDE_GROUP", 100)
    assert all((x == y).all() for x, y in zip(plain, token_links.linked_pairs(a, b, *groups)))
    assert plain[3].sum() == 21 * 4 + 10 * 397 + 369 * 99


def test_whitening_equals_numpy(spark):
    r = np.random.default_rng(2)
    c = (r.normal(size=(300, 12)) * np.linspace(1, 3, 12)).round(3)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(c)] + [(1000 + i, c[0].tolist(), "copy") for i in range(200)]
    odd = [(-1, None, ""), (-2, [None] * 12, ""), (-3, [float("nan")] * 12, ""), (-4, [float("inf")] * 12, ""), (-5, [], ""), (-6, [1.0], "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, component string").repartition(4)
    got = whitening.whitened(df, "v").toPandas()
    assert len(got) == 4 * 500 and (got.vec_id >= 0).all() and got.identity_error.max() < 1e-12
    x = np.floor(256 * c).astype(int)
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id < 1000)].sort_values("vec_id")
        want = (x - total / n) @ directions[:, -k] / np.sqrt(values[-k])
        assert np.abs(np.abs(part.whitened) - np.abs(want)).max() < 1e-9
        assert part.explained.to_numpy() == pytest.approx(values[-k] / values.sum())
        assert (part.deviation.to_numpy() == ((n * x - total) ** 2).sum(axis=1)).all() and (part.n == n).all()


def test_singular_values_and_vectors_of_hard_matrices():
    r = np.random.default_rng(0)
    graded, rank, equal = r.normal(size=(90, 30)) * np.logspace(0, -9, 30), r.normal(size=(50, 3)) @ r.normal(size=(3, 20)), np.eye(12) * 3
    for a in (graded, rank, equal, np.kron(np.eye(5), r.normal(size=(4, 4))), r.normal(size=(5, 1)), r.normal(size=(3, 10))):
        diagonal, upper, turn = whitening.bidiagonal(np.linalg.qr(a, mode="r"))
        values, want = whitening.squared_singular_values(diagonal, upper), np.linalg.svd(a, compute_uv=False) ** 2
        count = int((want > want[0] * 1e-25).sum())
        assert values[:count] == pytest.approx(want[:count], rel=1e-6 if a is graded else 1e-12)
        v = turn @ whitening.twisted_vectors(diagonal, upper, values[:count])
        assert np.abs(v.T @ v - np.eye(count)).max() < 1e-9
        assert np.abs(a.T @ (a @ v) - v * values[:count]).max() < 1e-12 * want[0]


def test_tables_without_rows_or_variance(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.digests(docs).count() == token_links.with_link_counts(docs).count() == 0
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, v array<double>")
    assert whitening.whitened(vectors, "v").count() == whitening.whitened(vectors.limit(0), "v").count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [0.0, 0.5]), (2, [0.5, 0.5])], vectors.schema), "v").count() == 2
