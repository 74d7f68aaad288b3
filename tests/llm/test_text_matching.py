"""Token alignment, fingerprints and ranked search against plain versions, on texts made up for these tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from unspent.llm import alignment, byte_bpe, fingerprints, packing, queries, ranked_search
from unspent.llm.memo import Memo

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [
    None,
    "",
    " ",
    "  two  blanks \n and a tail ",
    "plain words, and plain WORDS again; the rest isn't plain",
    "naïve café 東京タワー 🎉🎉 𝄞x ꟋꟋ's",
    "a▁mark that one tokenizer reads as a blank",
    "<|endoftext|> </s> as plain text",
    "\t\r\n\x00\x1c x",
    "x" * 5000,
    "ab " * 3000,
    "1234567890 12.5% 'tis they'll",
]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(alignment.read_tokenizers())


def plain_groups(aligner, text):
    """Groups by byte ends alone, over the whole text at once."""
    if not text:
        return []
    a, b = aligner.ids(text)
    x, y = [aligner.left_bytes[i] for i in a], [aligner.right_bytes[i] for i in b]
    if not b"".join(x) == b"".join(y) == b" " + text.encode():
        return []
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (x, y)]
    found, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        found.append((a[i:p], b[j:q]))
        i, j = p, q
    return found


def written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@needs_vocabulary
@pytest.mark.parametrize("text", TEXTS)
def test_groups_are_those_of_shared_byte_ends(aligner, text):
    assert next(aligner([text])).groups == written(plain_groups(aligner, text))


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'aAé中▁1🎉 "), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_groups_of_any_text(aligner, text):
    assert next(aligner([text])).groups == written(plain_groups(aligner, text))


@needs_vocabulary
def test_pair_counts_cover_all_documents(spark, aligner, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 20)
    texts = [*TEXTS, TEXTS[4], TEXTS[5]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    links = [[(p, q) for a, b in plain_groups(aligner, t) for p in a for q in b] for t in texts]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    expected = {i: (len(f), sum(count[p] == best[p[0]] for p in f), sum(count[p] for p in f)) for i, f in enumerate(links)}
    found = alignment.aligned(docs.repartition(3), alignment.read_tokenizers()).collect()
    assert {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in found} == expected and len(found) == len(texts)


@needs_vocabulary
def test_groups_as_text(spark, aligner):
    docs = spark.createDataFrame([(TEXTS[5],), (None,)], "text string")
    found = docs.select(alignment.token_groups(spark, alignment.read_tokenizers(), docs["text"])).collect()
    assert [r[0] for r in found] == [written(plain_groups(aligner, TEXTS[5])), ""]


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n'sre\ua7cb\u0378a1!\u3000<|"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_are_those_of_both_libraries(text):
    """Letters that are newer than Python's own tables, such as U+A7CB, are among the characters."""
    import tiktoken
    from tokenizers import Tokenizer

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    vocabulary, encode = byte_bpe._encoder(byte_bpe.read_vocabulary())
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    other = Tokenizer.from_str(packing.read_tokenizer())
    other.encode_special_tokens = True
    for text in (text, text + "\ua7cb's <|endoftext|>"):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode_ordinary(text)
        assert np.frombuffer(packing._encoder(packing.read_tokenizer())(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_memory_of_results_is_bounded():
    computed = []
    memo = Memo(lambda keys: computed.extend(keys) or [k * 2 for k in keys], limit=4000)
    for i in range(200):
        assert memo(["often", str(i), "often"]) == ["oftenoften", str(i) * 2, "oftenoften"]
        assert len(memo._young) + len(memo._old) < 25
    assert computed.count("often") == 1


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmno"), rng.integers(2, 9))) for _ in range(n))


def names(text):
    """The names of a text at the first level that counts."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    for _ in range(fingerprints.LEVEL):
        points, _ = fingerprints.phrases(points, np.array([0]))
    return points.tolist()


def test_equal_passages_share_inner_names_wherever_they_stand():
    passage = words(0, 60)
    inner = names(passage)[8:-8]
    for before in ("", "x", "some other words, ", words(1, 30)):
        found = names(before + passage + words(2, 5))
        at = found.index(inner[0])
        assert found[at : at + len(inner)] == inner


def likeness(a, b):
    return (a == b).mean()


def test_fingerprints_follow_what_texts_share():
    text, other = words(3, 600), words(4, 600)
    half = text[: len(text) // 2] + other[len(other) // 2 :]
    found = fingerprints.fingerprints([text, text, half, other, "", "a", "ab", "aaaaaaaaaa"])
    alone = np.concatenate([fingerprints.fingerprints([t]) for t in (text, text, half, other, "", "a", "ab", "aaaaaaaaaa")])
    assert (found == alone).all()
    assert likeness(found[0], found[1]) == 1
    assert 0.15 < likeness(found[0], found[2]) < 0.55  # a third of all names is common
    assert likeness(found[0], found[3]) < 0.1


def test_likeness_of_empty_texts(spark):
    rows = spark.createDataFrame([(None, ""), ("", "a"), ("a", "a"), ("long " * 50_000, "a")], "a string, b string")
    found = rows.select(*[fingerprints.fingerprinted(rows[c]).alias(c) for c in "ab"])
    found = [r[0] for r in found.select(fingerprints.likeness(found["a"], found["b"])).collect()]
    assert found[:3] == [1, 0, 1] and found[3] < 0.1


SEARCHED = [*TEXTS, TEXTS[4], *[words(i % 7, 3 + i) for i in range(60)], "Straße 12 STRASSE", "plain " * 400_000]
ASKED = [None, "", "!?", "plain WORDS plain", "x ab 12 straße", words(3, 20), "nowhere"]


def test_ranks_equal_the_sql_statement(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "DEPTH", 2)
    monkeypatch.setattr(ranked_search, "BLOCK", 100)
    documents = pa.table({"doc_id": [*range(len(SEARCHED))], "text": pa.array(SEARCHED, pa.string())})
    benchmark = pa.table({"item_id": [*range(len(ASKED))], "text": pa.array(ASKED, pa.string())})
    spark.createDataFrame(documents).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark).union(spark.createDataFrame(benchmark)).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = duckdb.connect().register("documents", documents).register("benchmark", benchmark).sql(ranked_search.RANKED_SEARCH_SQL).fetchall()
    found = [tuple(r) for r in queries.benchmark_documents(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 15


@settings(max_examples=100, deadline=None)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 5))
def test_reading_lists_finds_the_best_of_a_full_sum(seed, k):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 6, (4, 30)) * (rng.random((4, 30)) < 0.5)
    term, doc = np.nonzero(impacts)
    times = rng.integers(1, 3, 4)
    total = times @ impacts
    best = sorted((-int(s), d) for d, s in enumerate(total) if s)[:k]
    at, scores = ranked_search.Lists(doc, term, impacts[term, doc], 4, 30).best(np.arange(4), times, k, 0)
    assert sorted((-int(s), int(d)) for d, s in zip(at, scores))[:k] == best
