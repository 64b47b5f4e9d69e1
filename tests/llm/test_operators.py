"""Every corpus operator against a plain recomputation, on small rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tallyspark.llm import (disclosure, line_quality, near_duplicates, packing, phrase_index, repeated_text, sharding,
                            suffixes, target_likeness, token_counts, url_filter)

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll ledge marsh north ocean".split()


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[k]}{j}" for k, j in zip(random.integers(0, len(WORDS), n), random.integers(0, 9, n), strict=True))


LONG = prose(1, 120)
# all texts are made up for these tests
TEXTS = [(0, LONG), (1, LONG), (2, LONG + " one more"), (3, prose(2, 60)), (4, None), (5, ""), (6, "  \n\t "), (7, "Two words"),
         (8, "two WORDS"), (None, LONG), (9, prose(3, 30) + " " + LONG[:200] + " é ü"), (9, prose(3, 30)), (10, "x" * 30_000),
         (3, prose(2, 60)), (11, "a  b   c\n\nd <|endoftext|> e f")]
DOCS = "doc_id bigint, text string, source string, kept boolean, score double"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, text, "s", False, 0.5) for i, text in TEXTS], DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_finds_all_links(docs, no_docs):
    sets = {(i, text): shingles(text, 4) for i, text in TEXTS if i is not None}
    group = {i: i for i, _ in sets}
    for _ in sets:
        for (a, x), s in sets.items():
            for (b, y), t in sets.items():
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, 4, 80).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        (i, group.get(i), i is None or group[i] == i) for i, _ in TEXTS)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeats_are_cut_as_in_a_plain_search(docs, no_docs, monkeypatch):
    first = {}
    for i, text in TEXTS:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            if i is not None:
                first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    expected = Counter()
    for i, text in TEXTS:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if i is not None and first[data[k:k + 50]] < i:
                gone.update(range(k, k + 50))
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[i, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_text.remove_repeats(docs).collect())) == expected
    assert repeated_text.remove_repeats(no_docs).count() == 0
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 1 << 9)  # many buckets and blocks
    assert Counter(map(tuple, repeated_text.remove_repeats(docs).collect())) == expected


def test_suffix_array_orders_all_suffixes():
    random = np.random.default_rng(5)
    for n in range(60):
        text = random.integers(97, 97 + 1 + n % 4, n).astype(np.uint8)
        data = text.tobytes()
        assert suffixes.suffix_array(text, 64).tolist() == sorted(range(n), key=lambda k: data[k:])


def test_benchmark_phrases(spark, docs, no_docs):
    items = spark.createDataFrame([(1, LONG[300:420]), (2, "two words"), (3, None), (4, prose(8, 40))], "item_id int, text string")
    found = {(r.doc_id, r.n_words): r for r in phrase_index.benchmark_overlap(docs, items).collect()}
    words = LONG[300:420].split()
    inside = sum(" ".join(words)[1:-1].find(w) >= 0 for w in words)
    assert found[0, 120].items == ["1"] or inside < 13
    assert found[7, 2].items == found[8, 2].items == ["2"] and found[7, 2].contaminated
    assert found[3, 60].n_hit == 0 and not found[3, 60].contaminated
    assert phrase_index.benchmark_overlap(no_docs, items).count() == 0


def test_near_misses_match_only_with_slop(spark):
    docs = spark.createDataFrame([(1, "red green big blue")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    assert phrase_index.benchmark_overlap(docs, items).first().n_hit == 0
    assert phrase_index.benchmark_overlap(docs, items, slop=1).first().n_hit > 0


def test_packing_keeps_every_token(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, text in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            expected[i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    found = packing.pack_documents(docs, path, capacity=64).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_texts_may_hold_more_chunks_than_are_remembered(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, chunks = Tokenizer.from_file(path), packing.ChunkTokenizer(path)
    for texts in ([prose(1, 8)], [LONG, prose(2, 60)], [prose(1, 8), "é  ü"], [prose(3, 15)]):
        expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
        assert list(chunks.ids(texts)) == expected
        assert len(chunks.known) <= 20


def test_dominance_fixes_exact_pairs_and_lone_pieces():
    counts = np.bincount([10, 7, 7, 3, 6, 6], minlength=11)
    assert sorted(packing.plan_places(counts, 10)) and sum(n for _, n in packing.reduce_by_dominance(counts, 10)) == 5


def test_shards_only_give_to_a_new_shard(spark, no_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    found = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) and r.size == 3 for r in found)
    assert 1800 < sum(r.shard == 2 for r in found) < 2200
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(no_docs, [1.0]).count() == 0


def test_piece_counts_equal_the_tokenizer(docs):
    vocabulary = {"▁": -3.0, "▁two": -4.0, "▁t": -2.0, "wo": -2.0, "w": -3.0, "o": -3.0, "a": -1.0, "aa": -2.0, "x": -1.0}
    bytes_ = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *bytes_, *vocabulary.items()], 0, True))
    counter = token_counts.PieceCounter(vocabulary)
    for text in ("two", "aaaa two  wo", "é\n\ntwo\nzz ", " a"):
        piece_vocabulary_counts = counter.text_pieces(text)
        assert piece_vocabulary_counts == len(reference.encode("▁" + text.replace(" ", "▁")).ids)
    assert counter.text_pieces("") == 0


def test_rule_counts_and_verdicts(spark, docs, no_docs):
    good = spark.createDataFrame([(prose(k, 50),) for k in range(20)], "text string")
    junk = " ".join(f"{w}@@##" for w in prose(50, 40).split())
    more = docs.union(spark.createDataFrame([(20, junk, "s", False, 0.0), (21, "a b c d e f\n" * 4, "s", False, 0.0)], DOCS))
    found = {r.doc_id: r for r in target_likeness.judge_documents(more, good).collect()}
    assert found[3].kept and not found[20].kept and not found[20].base_failed
    assert (found[21].n_repeat_words, found[21].n_dup_lines, found[21].n_words, found[21].word_chars) == (24, 3, 24, 24)
    assert found[21].base_failed and found[4].base_failed and found[20].n_symbols == 80
    assert target_likeness.judge_documents(no_docs, good).count() == 0


def test_line_model_separates_held_out_documents(spark, docs):
    rows = [(k, "\n".join(prose(9 * k + j, 12).capitalize() if k % 2 else "BUY!! NOW!! $$$ BUY!! BUY!!" for j in range(4)))
            for k in range(120)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)], "doc_id int, quality int")
    model = line_quality.learn_line_model(table, labels)
    held_out = line_quality.score_documents(table.where("doc_id >= 80"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held_out)
    assert all(0 <= r.score <= 1 for r in line_quality.score_documents(docs, model).collect())
    assert {r.score for r in line_quality.score_documents(docs, None).collect()} == {0.5}


def test_url_rules_and_sites(spark):
    pages = spark.createDataFrame([(1, "https://WWW.Example.com/en/x?q"), (2, "http://a.example.com/en/"), (3, "http://com"), (4, None),
                                   (5, "no scheme"), (6, "http://shop.bad.org/x"), (7, "http://bad.org"), (8, "http://notbad.org")],
                                  "page_id int, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    found = url_filter.judge_urls(pages, rules, spark.createDataFrame([("bad.org",)], "key string"))
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: (None, "allow"), 4: (None, "allow"),
        5: (None, "allow"), 6: (None, "block"), 7: (None, "block"), 8: (None, "allow")}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(universe.where("key % 7 = 0"), universe)
    assert universe.where(cascade.lists(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_personal_data_and_revealing_names(spark, docs, no_docs):
    # addresses, numbers and names are invented
    notes = [(100 + k, f"{a} Zorblat z@mail.example.org {b}") for k, (a, b) in
             enumerate(zip(WORDS[:6], WORDS[6:12], strict=True))]
    rows = notes + [(200, "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +1 (017) 555-7713.")]
    rows += [(300 + k, prose(k, 20)) for k in range(50)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    texts = {r.doc_id: r.text for r in disclosure.sanitise_texts(table).collect()}
    assert texts[200] == "ip 10.0.0.256 and [ip], card [card], call [phone]."
    assert texts[100] == "amber [term] [email] grove"
    assert texts[300] == prose(0, 20)
    assert disclosure.sanitise_texts(docs).count() == len(TEXTS) and disclosure.sanitise_texts(no_docs).count() == 0


def test_copies_and_fixed_phrases_hide_no_revealing_name(spark):
    # addresses and names are invented
    rows = [(k, f"{prose(k, 20)} Contact Zorblat z@mail.example.org for details") for k in range(8)]
    rows += [(100 + k, f"{prose(50 + min(k, 3), 9)} Quibnar q@mail.example.org {WORDS[min(k, 3)]}") for k in range(40)]
    rows += [(200 + k, f"{prose(90, 9)} Wexford w@mail.example.org {WORDS[0]}") for k in range(9)]
    rows += [(300 + k, prose(100 + k, 20)) for k in range(60)]
    texts = {r.doc_id: r.text for r in disclosure.sanitise_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert not any("Zorblat" in text or "Quibnar" in text for text in texts.values())
    assert all("Wexford" in texts[200 + k] for k in range(9))  # copies of one text show nothing


def test_revealing_names_go_wherever_they_stand(spark):
    # addresses and names are invented
    rows = [(k, f"É Zorblat {prose(k, 60)} ZORBLAT, z@mail.example.org {prose(20 + k, 60)} zorblat") for k in range(12)]
    rows += [(50, "Only Zorblat, mail example"), (51, "Zorblats stay")] + [(100 + k, prose(100 + k, 20)) for k in range(80)]
    texts = {r.doc_id: r.text for r in disclosure.sanitise_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert texts[3] == f"[term] [term] {prose(3, 60)} [term], [email] {prose(23, 60)} [term]"
    assert texts[50] == "Only [term], mail example" and texts[51] == "Zorblats stay" and texts[100] == prose(100, 20)


def test_long_labelled_documents_teach_the_line_model(spark):
    good, bad = "The committee met on a quiet morning and agreed.", "$$$ BUY BUY ### 99 99 <<WIN>> $$$"
    rows = [(k, "\n".join([good if k % 2 else bad] * 100), k % 2) for k in range(20)]  # made-up prose and junk
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.learn_line_model(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert all((r.score > 0.5) == r.quality for r in line_quality.score_documents(table, model).collect())


def test_phrase_index_keeps_few_shards_in_one_file(spark, monkeypatch):
    tables, store = [], phrase_index.stored
    monkeypatch.setattr(phrase_index, "stored", lambda *args: tables.append(store(*args)) or tables[-1])
    # made-up texts, each longer than a shard
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', 400000)").alias("text")).coalesce(1)
    items = spark.createDataFrame([("i", "words some words")], "item_id string, text string")
    assert {(r.n_words, r.n_hit) for r in phrase_index.benchmark_overlap(docs, items).collect()} == {(800_000, 799_999)}
    shards = [r["count"] for r in tables[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(shards) == 9 and max(shards) <= phrase_index.SHARDS_PER_FILE


def test_quality_rules_judge_few_bytes_at_once(spark, monkeypatch):
    slices = target_likeness.slices

    def checked(*args, **options):
        for part in slices(*args, **options):
            assert part.nbytes < 2 << 20
            yield part

    monkeypatch.setattr(target_likeness, "slices", checked)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('made up ', 250)").alias("text")).coalesce(1)
    assert target_likeness.judge_documents(docs, docs).where("n_words = 500").count() == 3000
