"""Scoring of texts with a hierarchical Pitman-Yor language model.

Every preceding word of some frequency has its own restaurant.  Rarer ones,
after which too little was seen, share one for each class (length and closing
mark).  All restaurants have one parent over single words.  Customers (word
occurrences) are seated by repeated sampling; tables send a customer to the
parent.  Probabilities come from counts averaged over the samples.  What
discounts set aside in the parent is the chance of words never seen, shared
evenly among as many of them as there are known words.

Word counts grow with the corpus, so they are never gathered in one place.
Texts are taken in blocks.  A block sends each of its (word, context) pairs
once to the part that seats the word, gets the pair's probability back, and
adds up its texts.  The few most frequent words are spread over all parts by
context, and only two sums of each meet.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm.common import fold, packed, read_table, stored

FOLDS, HELD_OUT = 7, 2
# Classes of preceding words.  The lowest bits of a word's id hold its own.
CLASSES = 64
# A preceding word has its own restaurant from this share of all words on, so there are fewer than 60,000.
OWN_CONTEXT = 1 / 60_000
END = 0
STRENGTH = 1.0
# Rounds of seating, and how many of the last ones are averaged.
ROUNDS, AVERAGED = 4, 3
# Characters per part; the pairs of a part (about a tenth of them) fit one task.
PART_CHARS = 5_000_000
# Words per block of texts.
BLOCK_WORDS = 500_000
# Words with more occurrences than an average part, times this, are spread over all parts by context.
SPREAD_SHARE = 1.0


class WordIds(dict):
    """64-bit id of each word: a hash, with the class of the word in the lowest bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        mark = 1 if word.endswith(b".") else 2 if word.endswith(b",") else 0
        found = xxhash.xxh64_intdigest(word) // CLASSES * CLASSES + 1 + 3 * min(len(word) - 1, 20) + mark % 3
        self[word] = found
        return found


def word_ids(text: str | None, ids: WordIds) -> np.ndarray:
    """Ids of the words of a text, A-Z in lower case, and the end."""
    words = (text or "").encode().lower().split()
    return np.fromiter((*map(ids.__getitem__, words), END), np.uint64, len(words) + 1)


def seat(customers: np.ndarray, parent: np.ndarray, fresh: np.ndarray, discount: float, random) -> np.ndarray:
    """Tables at which the customers of each dish sit, seated one after another.

    A customer opens a new table with weight ``fresh * parent``.  Beyond the
    first dozens, customers of a dish are seated in small blocks.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated, active = 1, np.flatnonzero(customers > 1)
    while len(active):
        block = np.minimum(max(1, seated // 16), customers[active] - seated)
        new = fresh[active] * parent[active]
        tables[active] += random.binomial(block, new / (new + seated - discount * tables[active]))
        seated += max(1, seated // 16)
        active = active[customers[active] > seated]
    return tables


def discount_of(counts: np.ndarray) -> float:
    """Discount that fits how many counts are one and two."""
    ones, twos = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.95))


def sample_counts(
    word: np.ndarray, context: np.ndarray, count: np.ndarray, share: np.ndarray, parts: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted counts of (word, context) pairs and, in the parent, of words.

    ``word`` numbers the words from 0.  Returns the pairs' discounted
    counts, the words' discounted parent counts, and the parent's customers,
    averaged over the last rounds.  ``parts`` scales this part's totals.
    Words with a ``share`` of all occurrences have only some of their
    contexts here; what the parent knows of them is scaled up to that share
    for seating, and this part's portion is returned.
    """
    random = np.random.default_rng(seed)
    n_words = len(share)
    totals = np.bincount(word, count, n_words)
    customers_in_all = max(totals.sum() * parts, 1)
    scale = np.where((share > 0) & (totals > 0), share * customers_in_all / np.maximum(totals, 1), 1)
    parent = totals * scale / customers_in_all
    own, above = discount_of(count), discount_of(np.bincount(word[count > 0], minlength=n_words))
    fresh = (STRENGTH + own * parts * np.bincount(context[count > 0], minlength=int(context.max(initial=0)) + 1))[context]
    pairs, words, customers = np.zeros(len(word)), np.zeros(n_words), np.zeros(n_words)
    for i in range(ROUNDS):
        tables = seat(count, parent[word], fresh, own, random)
        sent = np.bincount(word, tables, n_words)
        whole = np.ceil(sent * scale).astype(np.int64)
        shared = seat(whole, np.full(n_words, 1 / max(n_words * parts, 1)), np.full(n_words, STRENGTH + above * n_words * parts), above, random)
        left = np.maximum(sent - above * shared / scale, 0)
        parent = left * scale / max(sent.sum() * parts, 1)
        if i >= ROUNDS - AVERAGED:
            pairs += (count - own * tables) / AVERAGED
            words += left / AVERAGED
            customers += sent / AVERAGED
    return pairs, words, customers


PIECE = "part long, block long, word binary, runs binary, context binary, count binary, texts binary, lengths binary, docs binary"
PART = (
    "part long, blocks binary, sizes binary, often binary, runs binary, parent binary, total binary, context binary, "
    "count binary, pairs binary, first binary, parent_sum double, sent_sum double, n_words long, "
    "spread binary, spread_count binary, spread_parent binary, "
    "block long, texts binary, lengths binary, docs binary, text_runs binary"
)
SUMS = "row long, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, learning from rows whose ``learn`` is true.

    Returns the columns of ``docs`` without ``text`` and, per row,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single
    words with add-one smoothing) and ``score``; these replace columns of the
    same names.  A NULL text counts as empty and consists of its end alone.
    Repeated rows are scored alike.  With nothing to learn from, every word
    is new.
    """
    keyed = docs.select("text", "learn", F.xxhash64("doc_id", "text", "learn").alias("row"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(8, chars // PART_CHARS)
    frequent, contexts, shares = _frequent_words(docs, parts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, waiting, size = WordIds(), [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, learn, text in zip(batch["row"], batch["learn"], batch["text"]):
                waiting.append((row, learn, word_ids(text, ids)))
                size += len(waiting[-1][2])
                if size >= BLOCK_WORDS:
                    yield _block(block, waiting, frequent, contexts, parts)
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield _block(block, waiting, frequent, contexts, parts)

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        return _learn_part(part, frequent, shares, parts)

    learned = stored(keyed.mapInPandas(deal, PIECE).groupBy("part").applyInPandas(learn, PART), "word-parts")
    of_words, of_texts = learned.filter("blocks IS NOT NULL"), learned.filter("texts IS NOT NULL")

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {kind: np.zeros(n) for kind, n in sizes.items()}
        for batch in batches:
            for _, part in batch.iterrows():
                _add_totals(part, sums)
        yield pd.concat([pd.DataFrame({"kind": kind, "i": (i := np.flatnonzero(n)), "n": n[i]}) for kind, n in sums.items()])

    sizes = {"all": 3} | dict.fromkeys(("customers", "pairs"), CLASSES + len(contexts)) | dict.fromkeys(("counts", "parents"), len(frequent))
    read = of_words.select("context", "count", "pairs", "first", "parent_sum", "sent_sum", "n_words", "spread", "spread_count", "spread_parent")
    # Two numbers for each context and for each frequent word.
    collected = read.mapInPandas(totals, "kind string, i long, n double").groupBy("kind", "i").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    model = _Model({kind: np.bincount(own["i"], own["n"], n) for kind, n in sizes.items() for own in [collected[collected["kind"] == kind]]})
    shared = docs.sparkSession.sparkContext.broadcast(packed(model))
    tokens, smoothed = int(model.tokens), float(model.tokens + model.words + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_model = pickle.loads(shared.value)
        for batch in batches:
            for _, part in batch.iterrows():
                yield own_model.score(part)

    def add_up(block: pd.DataFrame) -> pd.DataFrame:
        return _sums_of_texts(block, smoothed)

    scored = of_words.select("part", "blocks", "sizes", "often", "runs", "parent", "total", "context", "pairs")
    scored = scored.mapInPandas(score, "block long, part long, chance binary, total binary")
    by_block = scored.unionByName(of_texts.select("block", "texts", "lengths", "docs", "text_runs"), allowMissingColumns=True)
    names = ["n_tokens", "n_known", "base_score", "score"]
    # Equal rows have equal sums, up to the order of adding.
    by_row = by_block.groupBy("block").applyInPandas(add_up, SUMS).groupBy(F.col("row").alias("_row")).agg(*(F.max(c).alias(c) for c in names))
    rest = [c for c in docs.columns if c not in ("text", "train_tokens", *names)]
    rows = docs.select(*rest, F.xxhash64("doc_id", "text", "learn").alias("_row"))
    return rows.join(by_row, "_row").drop("_row").withColumn("train_tokens", F.lit(tokens))


def _frequent_words(docs: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted ids of words too frequent for one of ``parts`` parts, of those that are contexts of their own, and the shares of the former.

    Words are counted over all texts.  The end is always too frequent.
    """

    def counted(waiting: list[np.ndarray]) -> pd.DataFrame:
        words, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pd.DataFrame({"word": words.view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, waiting, size = WordIds(), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(word_ids(text, ids))
                size += len(waiting[-1])
                if size >= BLOCK_WORDS:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    counts = stored(docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Fewer than parts / SPREAD_SHARE words can be that frequent.
    above = lambda share: {r.word: r.n / total for r in counts.filter((F.col("n") > share * total) | (F.col("word") == END)).collect()}
    as_ids = lambda found: np.unique(np.array(list(found), np.int64).view(np.uint64))
    shares = {END: 0.0} | above(SPREAD_SHARE / parts)
    frequent = as_ids(shares)
    return frequent, as_ids(above(OWN_CONTEXT)), np.array([shares[i] for i in frequent.view(np.int64).tolist()])


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers together."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _restored(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _block(block: int, texts: list[tuple[int, bool, np.ndarray]], frequent: np.ndarray, contexts: np.ndarray, parts: int) -> pd.DataFrame:
    """The different (word, context) pairs of some texts, by the part that learns each word, and which pairs each text has.

    Pairs are numbered in order of part, word and context.
    """
    word = np.concatenate([w for *_, w in texts])
    before = np.concatenate([np.concatenate([[np.uint64(0)], w[:-1]]) for *_, w in texts])
    lengths = np.array([len(w) for *_, w in texts], np.uint32)
    docs, learn = np.array([r for r, *_ in texts], np.int64), np.array([x for _, x, _ in texts], bool)
    context = (before % np.uint64(CLASSES)).astype(np.int64)
    if len(contexts):
        at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
        context = np.where(contexts[at] == before, CLASSES + at, context)
    words, number = np.unique(word, return_inverse=True)
    part = (words // np.uint64(CLASSES) % np.uint64(parts)).astype(np.int64)[number]
    spread = np.isin(words, frequent)[number]
    part[spread] = (part[spread] + context[spread]) % parts
    entries, entry = np.unique(part << 32 | number, return_inverse=True)
    words, part = words[entries & 0xFFFFFFFF], entries >> 32
    pairs, pair = np.unique(entry << 16 | context, return_inverse=True)
    count = np.bincount(pair, np.repeat(learn, lengths), len(pairs)).astype(np.uint32)
    runs = np.bincount(pairs >> 16, minlength=len(words)).astype(np.uint32)
    context, ends = (pairs & 0xFFFF).astype(np.uint16), np.concatenate([[0], np.cumsum(runs, dtype=np.int64)])
    rows = []
    found, starts = np.unique(part, return_index=True)
    for p, a, b in zip(found.tolist(), starts, [*starts[1:], len(words)]):
        own = slice(ends[a], ends[b])
        rows.append((p, block, words[a:b].tobytes(), runs[a:b].tobytes(), context[own].tobytes(), count[own].tobytes(), None, None, None))
    # A text's sum does not depend on order, so its pairs are sorted and only the steps between them kept.
    sorted_pairs = np.sort(np.repeat(np.arange(len(texts)), lengths) << 32 | pair) & 0xFFFFFFFF
    steps = np.diff(sorted_pairs, prepend=0).astype(np.int32)
    rows.append((int(docs[0]) % parts, block, None, _squeezed(runs), None, None, _squeezed(steps), lengths.tobytes(), docs.tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])


def _learn_part(part: pd.DataFrame, frequent: np.ndarray, shares: np.ndarray, parts: int) -> pd.DataFrame:
    """Counts of one part's words and contexts for each block that has them; texts pass through."""
    texts = part[part["word"].isna()][["part", "block", "texts", "lengths", "docs", "runs"]].rename(columns={"runs": "text_runs"})
    part = part[part["word"].notna()].sort_values("block")
    columns = [c.split()[0] for c in PART.split(", ")]
    if part.empty:
        return texts.reindex(columns=columns)
    join = lambda column, kind: np.concatenate([np.frombuffer(b, kind) for b in part[column]])
    words, runs, contexts, counts = join("word", np.uint64), join("runs", np.uint32), join("context", np.uint16), join("count", np.uint32)
    known, word_of = np.unique(words, return_inverse=True)
    # Blocks share pairs: count each pair once, over all blocks.
    unique, first, pair_of = np.unique(np.repeat(word_of, runs) << 16 | contexts, return_index=True, return_inverse=True)
    number, context = unique >> 16, unique & 0xFFFF
    count = np.bincount(pair_of, counts, len(unique)).astype(np.int64)
    total = np.bincount(number, count, len(known)).astype(np.uint32)
    often = np.where(np.isin(known, frequent), np.searchsorted(frequent, known), -1).astype(np.int32)
    spread = often >= 0
    share = np.where(spread, shares[often], 0)
    pairs, parent, sent = sample_counts(number, context, count, share, parts, int(part["part"].iloc[0]))
    pairs, parent = pairs.astype(np.float32), parent.astype(np.float32)
    once = np.zeros(len(contexts), bool)
    once[first] = True
    sizes = np.array([len(b) // 8 for b in part["word"]], np.uint32)
    found = {
        "part": int(part["part"].iloc[0]), "blocks": part["block"].to_numpy(np.int64).tobytes(), "sizes": sizes.tobytes(),
        "often": _squeezed(often[word_of]), "runs": _squeezed(runs), "parent": _squeezed(parent[word_of]), "total": _squeezed(total[word_of]),
        "context": contexts.tobytes(), "count": _squeezed(count.astype(np.uint32)[pair_of]), "pairs": _squeezed(pairs[pair_of]),
        "first": np.packbits(once).tobytes(), "parent_sum": parent.sum(dtype=float), "sent_sum": sent.sum(), "n_words": int((total[~spread] > 0).sum()),
        "spread": often[spread].tobytes(), "spread_count": total[spread].tobytes(), "spread_parent": parent[spread].tobytes(),
    }
    rows = [found, *texts.to_dict("records")]
    return pd.DataFrame(rows, columns=columns).astype({"n_words": "Int64", "block": "Int64"})


def _add_totals(part: pd.Series, sums: dict[str, np.ndarray]) -> None:
    """Add what the whole model needs of a part to ``sums``."""
    context = np.frombuffer(part["context"], np.uint16)
    once = np.unpackbits(np.frombuffer(part["first"], np.uint8), count=len(context)).astype(bool)
    sums["customers"] += np.bincount(context[once], _restored(part["count"], np.uint32)[once], len(sums["customers"]))
    sums["pairs"] += np.bincount(context[once], _restored(part["pairs"], np.float32)[once], len(sums["pairs"]))
    sums["all"] += [part["parent_sum"], part["sent_sum"], part["n_words"]]
    spread = np.frombuffer(part["spread"], np.int32)
    sums["counts"][spread] += np.frombuffer(part["spread_count"], np.uint32)
    sums["parents"][spread] += np.frombuffer(part["spread_parent"], np.float32)


class _Model:
    """Totals of the whole model."""

    def __init__(self, sums: dict[str, np.ndarray]):
        parent, sent, words = sums["all"]
        self.parents, self.counts = sums["parents"], sums["counts"]
        self.tokens, self.words = sums["customers"].sum(), words + (self.counts > 0).sum()
        self.customers = STRENGTH + sums["customers"]
        # What the discounted counts leave free goes to the parent, and there to new words.
        self.free = 1 - sums["pairs"] / self.customers
        self.sent = STRENGTH + sent
        self.unseen = (1 - parent / self.sent) / (self.words + 1)

    def score(self, part: pd.Series) -> pd.DataFrame:
        """Chance of each pair and count of each word of one part, by block."""
        often, runs, context = _restored(part["often"], np.int32), _restored(part["runs"], np.uint32), np.frombuffer(part["context"], np.uint16).astype(np.int64)
        parent, total, pairs = (_restored(part[c], t).astype(float) for c, t in (("parent", np.float32), ("total", np.uint32), ("pairs", np.float32)))
        shared = often >= 0
        parent[shared], total[shared] = self.parents[often[shared]], self.counts[often[shared]]
        above = np.repeat(np.where(total > 0, parent / self.sent, self.unseen), runs)
        chance = np.log10(np.maximum(pairs / self.customers[context] + self.free[context] * above, 1e-300)).astype(np.float32)
        upto = lambda sizes: np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        total, words = total.astype(np.int64), upto(np.frombuffer(part["sizes"], np.uint32))
        ends = upto(runs)[words]
        rows = [(chance[a:b].tobytes(), total[c:d].tobytes()) for a, b, c, d in zip(ends, ends[1:], words, words[1:])]
        found = pd.DataFrame(rows, columns=["chance", "total"])
        return found.assign(block=np.frombuffer(part["blocks"], np.int64), part=part["part"])[["block", "part", "chance", "total"]]


def _sums_of_texts(block: pd.DataFrame, smoothed: float) -> pd.DataFrame:
    """Sums of the texts of one block over their pairs."""
    texts = block[block["texts"].notna()].iloc[0]
    pieces = block[block["texts"].isna()].sort_values("part")
    chance, total = np.frombuffer(b"".join(pieces["chance"]), np.float32), np.frombuffer(b"".join(pieces["total"]), np.int64)
    lengths = np.frombuffer(texts["lengths"], np.uint32).astype(np.int64)
    pair = np.cumsum(_restored(texts["texts"], np.int32), dtype=np.int64)
    word = np.repeat(np.arange(len(total)), _restored(texts["text_runs"], np.uint32))[pair]
    add = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return pd.DataFrame({
        "row": np.frombuffer(texts["docs"], np.int64), "n_tokens": lengths, "n_known": add((total > 0).astype(np.int64)[word]),
        "base_score": add(np.log10((total + 1) / smoothed)[word]), "score": add(chance.astype(float)[pair]),
    })


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
