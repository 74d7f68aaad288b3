"""Ranked search for words in all documents, by reading lists of scores from the top.

A query's terms each have a list of documents, those first to whose score the term adds
most.  The lists are read in step and never looked into at random.  What a document has
gathered so far is the lower end of its score; the upper end adds, for every list it hasn't
come up in, the next entry there.  Documents whose upper end falls below the k-th best lower
end are given up, and reading goes on until both ends meet for all others (the NRA algorithm
of Fagin, Lotem and Naor).  Then membership, ties and scores are exact.

Documents are independent of each other, so every task reads the lists of its own ones and
Spark ranks what the tasks found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query text that are searched for in one pass over the documents.
BLOCK = 16 << 20
#: Entries of each list that are read first; every further step reads twice as many.
DEPTH = 256
#: Bytes of text that are cut into terms at a time.
STEP = 1 << 20

#: Bytes of terms to themselves, A-Z to a-z, and all others to a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: The ten best documents of each item, stated over ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = """
with words as (
  select doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\\x{80}-\\x{10FFFF}]+')) as term
  from documents),
frequencies as (select doc_id, term, count(*) as tf from words group by all),
lengths as (select doc_id, count(*) as n from words group by all),
totals as (select count(*) as docs, sum(n)::bigint as words from lengths),
weights as (
  select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint as w
  from frequencies, totals group by term, docs),
asked as (
  select item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\\x{80}-\\x{10FFFF}]+')) as term
  from benchmark),
scores as (
  select item_id, doc_id,
    sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::bigint as score
  from asked join weights using (term) join frequencies using (term) join lengths using (doc_id), totals
  group by all)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
"""


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a bounded part at a time.

    A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.
    """
    text = text or b""
    start = 0
    while start < len(text):
        end = start + STEP
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def counted(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): a document's length in terms, and how often it holds known ones."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n bigint, terms array<int>, counts array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            sizes, names, counts, ends = [], [], [], [0]
            for value in batch:
                found: Counter[bytes] = Counter()
                for part in terms(value.as_py()):
                    found.update(part)
                hits = found.keys() & known.keys()
                sizes.append(found.total())
                names += map(known.__getitem__, hits)
                counts += map(found.__getitem__, hits)
                ends.append(len(names))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (names, counts)]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], names=["n", "terms", "counts"])

    return docs.select(F.col(key).alias("id"), count(F.col(text).cast("binary")).alias("found")).select("id", "found.*")


class Lists:
    """For each term the documents of a block that hold it, highest impact first."""

    def __init__(self, owners: np.ndarray, names: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort([-impacts, names])
        self.owners, self.impacts, self.n_docs = owners[order], impacts[order], n_docs
        self.starts = np.searchsorted(names[order], np.arange(n_terms + 1))

    def best(self, asked: np.ndarray, times: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the k best and score at least ``bar``, with their scores."""
        lower = np.zeros(self.n_docs, np.int64)
        seen = np.zeros((len(asked), self.n_docs), bool)
        at, ends = self.starts[asked], self.starts[asked + 1]
        open_ = np.arange(self.n_docs)
        depth = DEPTH
        while True:
            stops = np.minimum(at + depth, ends)
            for i, (a, b) in enumerate(zip(at, stops, strict=True)):
                lower[self.owners[a:b]] += times[i] * self.impacts[a:b]
                seen[i, self.owners[a:b]] = True
            at, depth = stops, 2 * depth
            unread = np.flatnonzero(at < ends)
            following = times[unread] * self.impacts[at[unread]]
            upper = lower[open_] + following @ ~seen[np.ix_(unread, open_)]
            if len(open_) >= k:
                bar = max(bar, np.partition(lower[open_], -k)[-k])
            near = upper >= max(bar, 1)
            open_, upper = open_[near], upper[near]
            if (upper == lower[open_]).all():
                return open_, lower[open_]


def search(docs: DataFrame, key: str, text: str, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """(query, id, score): the k best documents of each task for each query of one block."""
    asked = [Counter(t for part in terms((q or "").encode("utf-8", "replace")) for t in part) for _, q in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    stored = counted(docs, key, text, vocabulary).checkpoint()
    n_docs, n_terms = stored.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    wanted = [
        (i, np.array([vocabulary[t] for t in a], np.int64), np.array([*a.values()], np.int64)) for i, a in enumerate(asked) if a
    ]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        bars: dict[int, int] = {}
        for batch in batches:
            ids, n = batch["id"].to_numpy(), batch["n"].to_numpy()
            owners = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            names, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 25 + 75 * n * n_docs // max(n_terms, 1)
            lists = Lists(owners, names, weights[names] * (1_000_000_000 * tf // (1000 * tf + 8 * length[owners])), len(weights), len(ids))
            found = []
            for query, asked, times in wanted:
                at, scores = lists.best(asked, times, k, bars.get(query, 0))
                best = np.lexsort([ids[at], -scores])[:k]
                if len(best) == k:
                    bars[query] = max(bars.get(query, 0), int(scores[best[-1]]))
                found.append((np.full(len(best), query), ids[at[best]], scores[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query", "id", "score"])

    return stored.where("id is not null and size(terms) > 0").mapInArrow(read, "query bigint, id bigint, score bigint")


def ranked(queries: DataFrame, docs: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best documents for each of ``queries`` (id, text).

    A term's weight falls with the number of documents that hold it; what it adds to a
    document grows ever less with its occurrences and falls with the document's length.  Only
    scores above 0 count, equal ones rank by id.  Texts that are NULL or hold no term match
    nothing.  Documents without an id count in the statistics and are never found; copies of a
    query count once.  Queries are taken in blocks of bounded size, each a pass over the
    documents.
    """
    queries = queries.select(F.col("id").alias("query_id"), F.col("text").alias("asked")).distinct()
    size = queries.agg(F.sum(F.octet_length("asked"))).first()[0] or 0
    blocks = size // BLOCK + 1
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id", "asked"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(i, r["query_id"]) for i, r in enumerate(rows)], "query long, query_id long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = search(docs, key, text, [tuple(r) for r in rows], k).withColumn("rank", rank).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    return reduce(DataFrame.union, found)
