"""The training-data operators on small rows made up for these tests, against plain definitions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from unspent.llm import byte_bpe, language, licenses, near_vectors, packing, quality, queries, sharding, simhash, top_k
from unspent.llm.components import components

WORDS = "river stone walks under bright old maps turning every quiet corner with seven lanterns".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing"]) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def groups(ids, pairs):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


@pytest.mark.parametrize("n", [0, 1, 2, 41, 1500])
def test_shards_are_a_gapless_permutation(spark, n):
    rows = spark.range(n).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    found = sharding.shuffled_shards(rows, "doc_id", 7).collect()
    again = sharding.shuffled_shards(rows.repartition(5), "doc_id", 7).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in found} == {r["doc_id"]: (r["shard"], r["slot"]) for r in again}
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(found) == n


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    nodes = {n for p in pairs for n in p}
    assert {r["id"]: r["component"] for r in found} == groups(nodes, pairs) and len(found) == len(nodes)


@pytest.mark.parametrize("crowd", [100_000, 5])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)  # a small crowd opens trie nodes further down
    base = [prose(i, 400) for i in range(12)]
    texts = [t.replace(" ", "  ", 1).upper() if i % 2 else t + " end" for i, t in enumerate(base)] + base + [None, "", " \n", "one two", "One  two"]
    found = simhash.near_duplicates(docs_of(spark, texts), "doc_id", "text").collect()
    bits = {r["doc_id"]: r["bits"] for r in found}
    pairs = [(a, b) for a in bits for b in bits if a < b and ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(bits, pairs) and len(found) == len(texts)
    assert bits[24] == bits[25] == bits[26] == 0


def test_simhash_fingerprint_definition():
    text = "A b\x0bc d É é x \n y"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_top_inner_products_equal_brute_force(spark):
    x = np.random.default_rng(2).integers(-9, 9, (300, 12)) * np.arange(12, 0, -1)
    x[40:50] = x[3]  # ties
    rows = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "id long, vector array<double>")
    found = top_k.top_inner_products(rows, F.col("id") % 10 == 0, k=5, lead=3).collect()
    want = {}
    for q in range(0, 300, 10):
        order = [j for j in np.lexsort([np.arange(300), -(x @ x[q])]) if j != q][:5]
        want |= {(q, k): (int(j), float(x[q] @ x[j])) for k, j in enumerate(order, 1)}
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found} == want


def test_near_groups_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART", 20)  # several parts for the crowded filters
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 24))
    x[:50] = x[0] + rng.normal(size=(50, 24)) * 0.25
    x[60:64] = x[61]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24)]
    found = near_vectors.near_groups(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    links = {r["id"]: r["n_links"] for r in found}
    assert all(links[i] <= close[i].sum() for i in range(120)) and sum(links.values()) >= 0.99 * close.sum()
    want = groups(range(120), list(zip(*np.nonzero(close)))) | {900: 900, 901: 901}
    assert {r["id"]: r["component_id"] for r in found} == want


def test_packing_places_every_item_once():
    r = random.Random(4)
    for capacity in (10, 64, 2048):
        counts = {r.randint(1, capacity): r.randint(1, 400) for _ in range(40)}
        plan = packing.planned(counts, capacity)
        ends: dict[int, list] = {}
        for length, segments in plan.segments.items():
            for (a, first, offset), b in zip(segments, [s[0] for s in segments[1:]] + [counts[length]]):
                for i in range(b - a):
                    ends.setdefault(first + i, []).append((offset, offset + length))
        assert sum(map(len, ends.values())) == sum(counts.values()) and len(ends) == plan.bins
        for spans in ends.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= capacity and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_bpe_equals_the_library_and_decodes():
    import tiktoken

    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_vocabulary())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encode = byte_bpe.Encoder(vocabulary.merge_all)
    r = random.Random(1)
    parts = [" ", "\n", "'", "'s", "'re", "a", "the", "É", "12", "½", "!", "\t", "\x1c", "\x85", "日本", "🎉", " 's", "''s"]
    for text in ["", "a" * 3000, "ab" * 500 + " " * 300, *("".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3000))]:
        ids = np.frombuffer(encode(text), "<u4")
        assert ids.tolist() == library.encode_ordinary(text) and vocabulary.decode(ids) == text.encode()


@needs_vocabulary
def test_pieces_of_long_and_empty_documents(spark):
    docs = docs_of(spark, [None, "", "word " * 5000])
    rows = sorted(queries.packed_documents(docs).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    assert [r["length"] for r in rows[:2]] == [1, 1]
    long = rows[2:]
    assert all(r["length"] == 2048 for r in long[1:]) and [r["start"] for r in long] == [0, *np.cumsum([r["length"] for r in long])[:-1]]


def test_licences():
    scan = licenses.Scanner(queries.LICENSE_PHRASES)
    found = scan("é Licensed under the MIT-License; GNU General Public License, version 3. permit license")
    assert found["n_words"] == 14
    assert [(m["label"], m["start"]) for m in found["phrases"]] == [("mit", 4), ("gpl", 7)]
    assert [m["label"] for m in found["licenses"]] == ["mit", "gpl-3.0"]
    assert scan(None) == {"n_words": 0, "phrases": [], "licenses": []}
    assert all(r.words for r in licenses.rules())


def test_compression_classifiers(spark):
    other = "fluss stein wandert unter hellen alten karten jede stille ecke mit sieben laternen".split()
    foreign = lambda seed, n: " ".join(random.Random(seed).choices(other, k=n))
    texts = [prose(i, 80) if i % 2 else foreign(i, 80) for i in range(200)]
    docs = docs_of(spark, texts)
    model = language.fit(docs.select("doc_id", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de").alias("label")), docs)
    new = docs_of(spark, [prose(999, 30), foreign(998, 30), None, "", "12 !", "x" * 200_000])
    found = [r["f"] for r in new.orderBy("doc_id").select(language.identified(model, F.col("text")).alias("f")).collect()]
    assert [f["language"] for f in found[:5]] == ["en", "de", "und", "und", "und"] and all(f["rejected"] for f in found[2:5])
    judge = quality.fit(docs.select("doc_id", (F.col("doc_id") % 2).alias("label")), docs)
    scores = [r[0] for r in new.orderBy("doc_id").select(quality.scored(judge, F.col("text"))).collect()]
    assert scores[0] > 0.9 and scores[1] < 0.1 and all(0 <= s <= 1 for s in scores)
    nothing = quality.fit(docs.select("doc_id", F.lit(None).cast("int").alias("label")), docs)
    assert [r[0] for r in new.limit(1).select(quality.scored(nothing, F.col("text"))).collect()] == [0.5]


def test_dictionaries_hold_the_whole_sample(spark):
    docs = docs_of(spark, [" ".join(f"{i}x{j}" for j in range(700)) for i in range(2000)])
    content = language.fit(docs.select("doc_id", F.lit("en").alias("label")), docs).content["en"].decode()
    # The first and last word of a passage may be cut.
    tokens = [t.split("x") for passage in content.split("\n") for t in passage.split()[1:-1]]
    assert len({i for i, _ in tokens}) > 480 and max(int(j) for _, j in tokens) > 650


def test_texts_in_a_language_never_learned_are_rejected(spark):
    # Word lists and texts made up for this test.
    words = {
        "de": "der alte fluss wandert unter hellen brücken und jede stille ecke leuchtet mit sieben laternen".split(),
        "en": "the old river walks under bright bridges while every quiet corner shines with seven lanterns".split(),
        "es": "el viejo río camina bajo puentes claros mientras cada rincón tranquilo brilla con siete faroles".split(),
    }
    rows = [(i, label, " ".join(random.Random(i).choices(words[label], k=150))) for i in range(90) for label in [sorted(words)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    for missing in words:
        model = language.fit(docs.where((F.col("label") != missing) & (F.col("doc_id") < 60)).select("doc_id", "label"), docs)
        judge = language.Classifier(model)
        found = [(label, *judge(text, language.MARGIN)) for i, label, text in rows if i >= 60]
        assert all(rejected if label == missing else best == label and not rejected for label, best, _, rejected in found)
