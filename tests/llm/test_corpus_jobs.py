"""Corpus jobs over given tables against plain recomputations."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import jobs, phrase_index


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize("block_chars", [phrase_index.ITEM_BLOCK_CHARS, 2000])
def test_benchmark_overlap(spark, data_root, monkeypatch, block_chars):
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_CHARS", block_chars)
    folder = f"{data_root}/odd"
    windows = {}
    for item in rows(folder, "benchmark"):
        w = words(item["text"])
        for start in range(max(len(w) - 12, 1 if w else 0)):
            windows.setdefault(tuple(w[start:start + 13]), set()).add(item["item_id"])
    sizes = {len(w) for w in windows}
    expected = []
    for doc in rows(folder, "documents"):
        w, hit, items = words(doc["text"]), set(), set()
        for size in sizes:
            for start in range(len(w) - size + 1):
                found = windows.get(tuple(w[start:start + size]))
                if found:
                    hit.update(range(start, start + size))
                    items |= found
        ids = ",".join(sorted(str(i) for i in items if i is not None))
        expected.append((doc["doc_id"], len(w), len(hit), len(items), hashlib.sha256(ids.encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(w)))
    got = jobs.benchmark_overlap(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert sum(e[5] for e in expected) > 0


def test_items_with_equal_texts_are_all_named(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("b", "Two three"), ("a", "Two three"), ("a", "Two three"), (None, "Two three"), ("c", None)],
                                  "item_id string, text string")
    found = {r.doc_id: r for r in phrase_index.benchmark_overlap(docs, items).collect()}
    assert sorted(i for i in found[1]["items"] if i) == ["a", "b"] and len(found[1]["items"]) == 3
    assert found[2]["items"] == []
    none = phrase_index.benchmark_overlap(docs, items.where(F.lit(False)))
    assert [r.n_hit for r in none.collect()] == [0, 0]


def test_quality_rule_counts(spark, data_root):
    folder = f"{data_root}/odd"
    expected = []
    for doc in rows(folder, "documents"):
        text = doc["text"] or ""
        pattern = r"[^\x20\x09-\x0D]+"
        w = re.findall(pattern, text)
        lines, seen = 0, set()
        for line in text.split("\n"):
            if re.search(pattern, line):
                lines += line in seen
                seen.add(line)
        places = {}
        for start in range(len(w) - 4):
            places.setdefault(tuple(w[start:start + 5]), []).append(start)
        repeated = {at + i for starts in places.values() if len(starts) > 1 for at in starts for i in range(5)}
        expected.append((doc["doc_id"], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated),
                         len(w) < 10 or 100 * len(repeated) > 20 * len(w)))
    got = jobs.quality_rules(spark, folder)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(expected)
    assert got.where("base_failed AND kept").count() == 0
