"""Ranked search by words over a whole corpus.

The index keeps the postings of some thousand documents per row.  Documents of
equal length share one normaliser and form a stratum; within it the postings
of a term are ordered by how often the document holds the term.  A term's
impact then depends on the stratum and that number alone, so it is computed
once for all documents that share both, and the largest impacts bound what a
stratum can score.  A search visits the strata with the highest bounds first
and leaves out those that cannot reach the best documents found so far.
All scores are whole numbers, exact in doubles up to 2^53.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maplens.llm.common import packed, read_table, stored

BEST = 20
# Impacts saturate with frequency; the normaliser mixes the length in by a quarter.
SCALE, TF_WEIGHT, NORM_WEIGHT, LENGTH_SHARE = 1_000_000_000, 1000, 12, 25
# Postings and documents in one row of the index, a few MB.
ROW_POSTINGS, ROW_DOCS = 300_000, 20_000
# Queries answered by one pass over the index, and their distinct terms.
PASS_QUERIES, PASS_TERMS = 256, 20_000
# Documents scored at a time.
SCORED_DOCS = 1024

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

INDEX = "n_docs long, n_terms long, docs binary, lengths binary, terms binary, ends binary, places binary, counts binary"
_INDEX_FIELDS = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in INDEX.split(", ")])


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, A-Z in lower case."""
    return (text or "").encode().translate(_LETTERS).split()


class _Rows:
    """Documents waiting to become one row of the index."""

    def __init__(self):
        self.numbers = defaultdict(lambda: len(self.numbers))
        self.docs, self.lengths, self.terms, self.counts = [], [], [], []
        self.postings = 0

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        found = Counter(terms)
        self.docs.append(doc_id)
        self.lengths.append(len(terms))
        self.terms.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.counts.append(np.fromiter(found.values(), np.int32, len(found)))
        self.postings += len(found)

    def batch(self) -> pa.RecordBatch:
        lengths = np.array(self.lengths, np.int64)
        by_length = np.argsort(lengths, kind="stable")
        place = np.empty(len(lengths), np.int32)
        place[by_length] = np.arange(len(lengths), dtype=np.int32)
        places = np.repeat(place, [len(t) for t in self.terms])
        terms, counts = np.concatenate(self.terms), np.concatenate(self.counts)
        # By term, then length of the document, then how often it holds the term.
        order = np.lexsort((-counts, lengths[by_length][places], terms))
        ends = np.cumsum(np.bincount(terms, minlength=len(self.numbers)))
        values = (
            len(lengths), int(lengths.sum()), np.array(self.docs, np.int64)[by_length].tobytes(), lengths[by_length].tobytes(),
            b" ".join(self.numbers), ends.astype(np.int64).tobytes(), places[order].tobytes(), counts[order].tobytes(),
        )
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _INDEX_FIELDS)], schema=_INDEX_FIELDS)


def index_texts(docs: DataFrame) -> DataFrame:
    """Write the index of ``doc_id`` and ``text``; other columns are ignored.

    Texts without a term, NULL ones among them, are not part of the index, nor
    are rows without ``doc_id``.  Repeated rows are documents of their own.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if terms := terms_of(text.as_py()):
                    rows.add(doc_id, terms)
                    if rows.postings >= ROW_POSTINGS or len(rows.docs) >= ROW_DOCS:
                        yield rows.batch()
                        rows = _Rows()
        if rows.docs:
            yield rows.batch()

    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return stored(texts.mapInArrow(build, INDEX), "word-index")


class Search:
    """Some queries, ready to be scored against rows of the index."""

    def __init__(self, queries: list[Counter]):
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries for t in q))}
        self.uses = np.zeros((len(self.terms), len(queries)))
        for i, query in enumerate(queries):
            for term, n in query.items():
                self.uses[self.terms[term], i] = n

    def weigh(self, n_docs: int, n_terms: int, holding: dict[int, int]) -> None:
        """Turn uses into weights, from how many documents hold each term."""
        self.n_docs, self.n_terms = n_docs, n_terms
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.terms))]
        self.uses *= np.array(weights, float)[:, None]

    def find(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of this search's terms that a row of the index has, and where they stand there."""
        known = self.terms
        found = [(known[t], i) for i, t in enumerate(row["terms"].split(b" ")) if t in known]
        return np.array(found, np.int64).reshape(-1, 2).T


class Best:
    """The best documents of every query so far."""

    def __init__(self, n_queries: int, size: int):
        self.size = size
        self.query, self.score, self.doc = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.ones(n_queries)  # scores below this are out

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.size
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        full = rank == self.size - 1
        self.least[query[full]] = score[full]


def search_row(search: Search, row: dict, best: Best) -> int:
    """Score the documents of one row of the index; returns how many were scored."""
    term, at = search.find(row)
    if not len(term):
        return 0
    docs, lengths, ends = (np.frombuffer(row[c], np.int64) for c in ("docs", "lengths", "ends"))
    places, counts = (np.frombuffer(row[c], np.int32) for c in ("places", "counts"))
    starts = np.concatenate([[0], ends[:-1]])[at]
    sizes = ends[at] - starts
    postings = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    term, place, count = np.repeat(term, sizes), places[postings], counts[postings].astype(np.int64)

    norms = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * search.n_docs) // search.n_terms
    norm, stratum = np.unique(norms, return_inverse=True)
    stratum = stratum[place]
    pairs, pair = np.unique(stratum * (count.max() + 1) + count, return_inverse=True)
    of, tf = np.divmod(pairs, count.max() + 1)
    impact = ((SCALE * tf) // (TF_WEIGHT * tf + NORM_WEIGHT * norm[of])).astype(float)[pair]

    largest = np.zeros((len(norm), len(search.terms)))
    np.maximum.at(largest, (stratum, term), impact)
    bounds = largest @ search.uses
    order = np.argsort(place, kind="stable")
    term, place, impact = term[order], place[order], impact[order]
    scored = 0
    for s in np.argsort(-bounds.max(axis=1), kind="stable"):
        first, last = np.searchsorted(norms, norm[s]), np.searchsorted(norms, norm[s], "right")
        for start in range(first, last, SCORED_DOCS):
            queries = np.flatnonzero(bounds[s] >= best.least)
            if not len(queries):
                break
            end = min(start + SCORED_DOCS, last)
            own = slice(np.searchsorted(place, start), np.searchsorted(place, end))
            used, column = np.unique(term[own], return_inverse=True)
            impacts = np.zeros((end - start, len(used)))
            impacts[place[own] - start, column] = impact[own]
            scores = impacts @ search.uses[np.ix_(used, queries)]
            doc, query = np.nonzero(scores >= best.least[queries])
            if len(doc):
                best.add(queries[query], scores[doc, query], docs[start + doc])
            scored += end - start
    return scored


def _passes(queries: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Queries in blocks that one pass over the index can answer."""
    ids, texts, terms = [], [], set()
    for item_id, text in queries.toLocalIterator():
        found = Counter(terms_of(text))
        if ids and (len(ids) == PASS_QUERIES or len(terms | found.keys()) > PASS_TERMS):
            yield ids, texts
            ids, texts, terms = [], [], set()
        ids.append(item_id)
        texts.append(found)
        terms |= found.keys()
    if ids:
        yield ids, texts


RANKED = "item_id long, rank int, doc_id long, score long"


def search_index(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every ``item_id`` of ``queries``, by their ``text``.

    Documents that share no weighty term with a query are left out, so a query
    may have fewer rows or none.  Of equal scores the smaller ``doc_id`` comes
    first.  Of several texts with one ``item_id`` the first by order counts.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    answers = [spark.createDataFrame([], RANKED)]
    for ids, texts in _passes(queries.groupBy("item_id").agg(F.min("text")) if n_docs else queries.limit(0).select("item_id", "text")):
        answers.append(_one_pass(index, Search(texts), ids, best, int(n_docs), int(n_terms)))
    found = answers[0]
    for answer in answers[1:]:
        found = found.unionByName(answer)
    return found


def _one_pass(index: DataFrame, search: Search, ids: list, best: int, n_docs: int, n_terms: int) -> DataFrame:
    spark = index.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(search.terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                term, at = search.find(row)
                holding[term] += np.diff(np.frombuffer(row["ends"], np.int64), prepend=0)[at]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], ["term", "n"])

    counted = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    search.weigh(n_docs, n_terms, dict(counted.collect()))  # at most PASS_TERMS rows, or one long query's terms
    shared = spark.sparkContext.broadcast(packed(search))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, top = pickle.loads(shared.value), Best(len(ids), best)
        for batch in batches:
            for i in range(batch.num_rows):
                search_row(search, batch.slice(i, 1).to_pylist()[0], top)
        item = pa.array([ids[q] for q in top.query], pa.int64())
        yield pa.RecordBatch.from_arrays([item, pa.array(top.doc), pa.array(top.score.astype(np.int64))], ["item_id", "doc_id", "score"])

    found = index.select("docs", "lengths", "terms", "ends", "places", "counts").mapInArrow(run, "item_id long, doc_id long, score long")
    # Every task names its best; they meet in two steps so that no task reads those of all.
    order = [F.desc("score"), F.asc("doc_id")]
    some = found.withColumn("part", F.spark_partition_id() % 64)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    index = index_texts(read_table(spark, base_dir, "documents"))
    return search_index(index, read_table(spark, base_dir, "benchmark").select(F.col("item_id").cast("long"), "text"))
