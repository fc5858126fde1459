"""Lexical search, whitening and exact copies against brute force, on small invented rows with odd cases."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import exact_dedup, lexical_search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n string, level string"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def some_docs(seed=4, n=150):
    """Invented texts of very unequal length, with copies, ties and odd rows."""
    pick = random.Random(seed)
    words = [f"Wort{k}ß" if k % 5 == 0 else f"t{k}" for k in range(120)]
    weights = [1 / (k + 1) for k in range(120)]
    texts = [" ".join(pick.choices(words, weights, k=pick.choice([1, 3, 20, 60, 400]))) for _ in range(n)]
    texts += [texts[2]] * 30 + [texts[5].upper(), texts[6] + ".", None, None, "", "!?", "É é", "é É", "t1 " * 3000]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, "t3 t4", "x", None), (None, "t3 t4", "x", None)]


def brute_force_search(docs, items, top):
    vectors = [(doc, Counter(TERM.findall(folded(text)))) for doc, text in docs]
    vectors = [(doc, terms) for doc, terms in vectors if terms]
    n_docs, n_words = len(vectors), sum(sum(terms.values()) for _, terms in vectors)
    df = Counter(term for _, terms in vectors for term in terms)
    out = []
    for item, text in set(items):
        scored = []
        for doc, terms in vectors:
            m = 10 + (90 * sum(terms.values()) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * terms[t]) // (1000 * terms[t] + 8 * m))
                        for t in set(TERM.findall(folded(text))) if t in terms)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("bucket", "block"), [(2048, 1 << 20), (7, 50)])
def test_search_finds_the_best_documents(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rows = some_docs()
    items = [(1, "t1 T2 t2 t117"), (2, " ".join(f"t{k} wort{k}ß" for k in range(40))), (3, None), (4, "..."), (5, "unheard"),
             (6, rows[9][1]), (6, rows[9][1]), (7, "é"), (None, "t7")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id int, text string"), top=5)
    assert dict(found.dtypes)["item_id"] == "int"
    want = brute_force_search([row[:2] for row in rows], [item for item in items if item[1]], 5)
    assert sorted(map(tuple, found.collect()), key=repr) == want


def test_search_in_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_whitening_matches_the_covariance(spark):
    pick = np.random.default_rng(3)
    # Two pairs of equal variances, and dimensions that say nothing new.
    base = pick.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0.5] @ pick.standard_normal((5, 12))
    rows = [(k, [float(c) for c in vector], "x") for k, vector in enumerate(base)]
    odd = [(900, None, "x"), (901, [None] + [0.0] * 11, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"),
           (904, [1.0], "x"), (905, [], "x"), (None, rows[0][1], "x"), (0, rows[0][1], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(3)
    got = whitening.whiten(vectors).toPandas()

    used = [np.floor(np.float32(v).astype(float) * 1024).astype(np.int64) + 100_000 for _, v, _ in rows + odd[-2:]]
    x = np.array(used)
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert set(got.n) == {n} and len(got) == n * 8 and got.component.max() == 8
    assert got.vec_id.isna().sum() == 8
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-8
    explained = got.drop_duplicates("component").sort_values("component").explained.to_numpy()
    assert np.allclose(explained, values[:8] / values.sum(), rtol=1e-6)
    deviation = {(k if k < 300 else -1): int(((n * row.astype(object) - sums) ** 2).sum()) for k, row in enumerate(x)}
    one = got[(got.vec_id == 17) & (got.component == 1)]
    assert one.deviation.iloc[0] == deviation[17]
    _, directions = np.linalg.eigh(centred.T @ centred / n)
    first = got[(got.component == 1) & got.vec_id.between(1, 299)].sort_values("vec_id").whitened.to_numpy()
    want = (centred @ directions[:, -1] / np.sqrt(values[0]))[1:300]
    assert min(np.abs(first - want).max(), np.abs(first + want).max()) < 1e-8


def test_equal_variances_are_all_found(spark):
    """Six directions with exactly the same variance, which a single start vector cannot tell apart."""
    rows = [(2 * k + s, [float((1 - 2 * s) * (j == k)) for j in range(6)]) for k in range(6) for s in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert got.component.max() == 6 and np.allclose(got.explained, 1 / 6) and got.identity_error[0] < 1e-10


def test_whitening_without_variance_is_empty(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(vectors).count() == 0
    assert whitening.whiten(vectors.limit(0)).count() == 0


def brute_force_copies(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(folded(text), []).append(doc)
    last = {text: max((doc for doc in docs if doc is not None), default=None) for text, docs in groups.items()}
    return Counter((doc, last[folded(text)], len(groups[folded(text)]), hashlib.sha256(folded(text).encode()).hexdigest())
                   for doc, text, *_ in rows), last, groups


@pytest.mark.parametrize("size", [3, 64, 4096])
def test_exact_copies(spark, size):
    rows = some_docs(n=40)
    long = "Añb " * 500
    rows += [(1000, long, "x", None), (1001, long + "c", "x", None), (1002, long.lower(), "x", None), (1003, long[4:], "x", None)]
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, DOCS).repartition(3), size).collect()
    want, last, groups = brute_force_copies(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_blocks_with_the_same_fingerprint_get_different_names(spark, monkeypatch):
    """With a constant in place of the fingerprint, only the bytes tell blocks apart."""
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(5).cast("long"))
    rows = [(k, text, None, None) for k, text in enumerate(["abcdef", "ABCdef", "abcxef", "abc", "", None, "defabc"])]
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, DOCS), 3).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6}


def test_no_documents_no_copies(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], DOCS)).count() == 0
