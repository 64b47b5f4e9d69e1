"""Whitening, spelling variants and the similarity join against plain recomputation, odd rows among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import eigen, set_join, spelling, whitening


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(0).normal(size=(30, 200))), np.diag([3.0, 3, 3, 1, 0, 0]), np.eye(5), np.ones((7, 7)),
    np.array([[2.0]]), np.array([[2.0, 1], [1, 2]]), np.zeros((3, 3)), np.kron(np.eye(4), np.array([[2.0, 1], [1, 2]]))])
def test_eigenvectors_solve_the_matrix(matrix):
    values, vectors = eigen.leading_eigenvectors(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


VECTORS = "vec_id bigint, embedding array<float>, whitened string, source string"


def test_whitening_over_distinct_vectors(spark):
    random = np.random.default_rng(3)
    good = [random.normal(size=5).astype("f4").tolist() for _ in range(40)]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [1.0, math.nan, 2.0, 3.0, 4.0], [math.inf] + [0.0] * 4, [1.0] * 4, [1e20] * 5]
    rows = [(k, v, "mine", "s") for k, v in enumerate(good + [good[0]] * 30 + odd)] + [(None, good[1], None, None)]
    table = spark.createDataFrame(rows, VECTORS)
    model = whitening.fit_whitening(table, components=3)
    found = whitening.whiten_vectors(table, model)
    assert found.columns == ["vec_id", "source", "deviation", "whitened"]
    x = np.floor(64 * np.array([v for _, v, _, _ in rows if v in good], float)).astype(int) + whitening.SHIFT
    fit = np.unique(x, axis=0)
    assert model.n == len(fit) == 40 and model.identity_error < 1e-9
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = np.abs((x - fit.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    got = found.collect()
    assert np.allclose(np.abs([r.whitened for r in got]), expected, atol=1e-8)
    assert [r.deviation for r in got] == ((40 * x - fit.sum(0)) ** 2).sum(1).tolist()


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    for table in (same, same.limit(0)):
        model = whitening.fit_whitening(table)
        assert model is None and whitening.whiten_vectors(table, model).count() == 0


def test_deviations_stay_exact_beyond_machine_numbers():
    x = np.array([[3 * 10**9, 1], [10**12, 5]])
    offsets = whitening.exact_offsets(x, 10**8, [7, 9])
    assert offsets.tolist() == [[10**8 * int(v) - s for v, s in zip(row, (7, 9), strict=True)] for row in x]
    assert whitening.squared_lengths(offsets) == [None, None]
    assert whitening.squared_lengths(np.array([[3, 4]])) == [25]


# texts and words are made up for these tests
def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ cafés, naïve-ly ābc x2y ÷"), (1, "été"), (2, None), (3, ""), (None, "Ok ok"), (4, "1 2 —")],
                                 "doc_id int, text string")
    expected = Counter()
    for doc, text in [tuple(r) for r in docs.collect()]:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[doc, re.sub("[A-Z]", lambda c: c[0].lower(), word)] += 1
    found = Counter()
    for r in spelling.document_words(docs).collect():
        found[r.doc_id, r.word] += r.n
    assert found == expected


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("frequent", [1, 30, 10**9])
def test_spelling_variants(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)  # from no gram to every gram made longer
    random = np.random.default_rng(4)
    words = {"".join(random.choice(list("aé"), int(random.integers(7, 10)))): int(10 ** random.integers(0, 5)) for _ in range(250)}
    words |= {"x" * 3000: 50, "x" * 3001: 2, "x" * 1500 + "y" + "x" * 1499: 3, "short": 100}
    table = spark.createDataFrame([(w, n) for w, n in words.items()] + [("x" * 3001, 3), (None, 5)], "word string, n bigint")
    words["x" * 3001] += 3
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert sum(form.get(form[w]) is not None for w in form) > 3  # forms of forms are among them
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_similar_sets_always_share_a_signature():
    random = np.random.default_rng(6)
    for size in [*range(1, 40), 100, 333, 1000]:
        for _ in range(12):
            grow = int(random.integers(0, size // 4 + 1))
            swapped = 0
            while 100 * (size - swapped - 1) >= 80 * (size + grow + swapped + 1):
                swapped += 1
            if 100 * (size - swapped) < 80 * (size + grow + swapped):
                continue
            values = random.integers(0, 1 << 63, size + grow + swapped, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(values[:size]), np.sort(values[swapped:])
            row, found = set_join.set_signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 80)
            assert set(found[row == 0].tolist()) & set(found[row == 1].tolist())


def test_similarity_join_finds_all_links(spark):
    random = np.random.default_rng(8)
    base = [f"w{k}" for k in range(60)]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "Two words"), (4, "two  WORDS"), (None, " ".join(base)), (5, "é ü ö é ü"), (6, "x" * 20_000)]
    for k in range(60):
        changed = list(base)
        for at in random.integers(0, 60, k % 4):
            changed[at] = f"c{random.integers(0, 3)}"
        texts.append((100 - k, " ".join(changed[: 60 - k % 7])))
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in texts], "doc_id int, text string, n_shingles int, vertex string")
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = set_join.join_similar_sets(docs).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in sets} and len(found) == len(texts)
    assert len({g for i, g in group.items() if i and i > 40}) > 3
    assert set_join.join_similar_sets(docs.limit(0)).count() == 0
