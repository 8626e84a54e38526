"""Removal of lines that repeat, exactly or with one word changed, across a corpus.

Two lines within one word edit (a word replaced, added or left out) agree on
one of two segments.  Lines are therefore split in two, and an index over
length and segment finds those that share one.  The rest of such lines may
still differ in one word, so it is split and probed again, until only the
edited word is left.  What then shares an index entry lies within one edit
of each other.  In order of place, a line then goes if one near it stays, so
that every removed line has a near copy left.  Only lines that still have
company are carried on, and no step pairs the members of a
group, so popular lines and their variants cost no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm.common import read_table, stored

# Shorter lines count as repeated only when they are equal.
MIN_WORDS = 10


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays are at most one edit apart.

    Banded and bit-parallel: ``exact`` and ``edited`` hold one bit for each
    of the three diagonals that one edit can reach (bit 1: no shift), set
    where the words so far agree with no or with one edit.
    """
    n = F.size(a)

    def step(state: Column, i: Column) -> Column:
        same = lambda shift, bit: F.when(F.get(a, i) == F.get(b, i + shift), bit).otherwise(0)
        match = same(-1, 1).bitwiseOR(same(0, 2)).bitwiseOR(same(1, 4))
        exact = state["exact"].bitwiseAND(match)
        left_out = F.shiftright(state["exact"], 1)
        added = F.shiftleft(exact, 1)
        edited = state["edited"].bitwiseAND(match).bitwiseOR(state["exact"]).bitwiseOR(left_out).bitwiseOR(added)
        return F.struct(exact.alias("exact"), edited.bitwiseAND(7).alias("edited"))

    start = F.struct(F.lit(2).alias("exact"), F.lit(6).alias("edited"))
    end = F.when(n > 0, F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), start, step)).otherwise(start)
    shift = F.size(b) - n
    diagonal = F.when(shift == -1, 1).when(shift == 0, 2).otherwise(4)
    return (F.abs(shift) <= 1) & (end["exact"].bitwiseOR(end["edited"]).bitwiseAND(diagonal) != 0)


def _halves(words: Column, key: Column, grown: Column, longer: Column) -> Column:
    """The two ways in which all but one segment of a line can be shared.

    ``grown`` tells whether partners differ by one word in length, and
    ``longer`` whether this line is the longer one.  Each entry has the
    index key of the shared segment and the place of the rest.
    """
    size = F.size(words)
    shared = size - longer.cast("int")  # words of the shorter partner
    half = F.when(grown, F.ceil(shared / 2)).otherwise(F.floor(shared / 2)).cast("int")
    head = half - grown.cast("int")
    tail = shared - head
    entry = lambda side, segment, start, length: F.struct(
        F.xxhash64(key, F.lit(side), segment).alias("key"), start.alias("start"), length.alias("length")
    )
    return F.array(
        entry("head", F.slice(words, F.lit(1), half), half + 1, size - half),
        entry("tail", F.slice(words, size - tail + 1, tail), F.lit(1), size - tail),
    )


def _with_company(rows: DataFrame) -> DataFrame:
    """Rows whose index key is shared by different lines, of both lengths where lengths differ."""
    groups = rows.groupBy("key", "grown").agg(
        F.min("line").alias("a"), F.max("line").alias("b"), F.min("longer").alias("c"), F.max("longer").alias("d")
    )
    shared = groups.filter((F.col("a") != F.col("b")) & (~F.col("grown") | (F.col("c") != F.col("d"))))
    return rows.join(shared.select("key"), "key", "left_semi")


def _lines_of(docs: DataFrame) -> DataFrame:
    """All lines with a word: document, line number, a hash of the line and its text without outer white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), F.posexplode(F.split(text, "\n", -1)).alias("line_no", "t"))
    rows = rows.withColumn("t", F.btrim("t", F.lit(" \t\x0b\x0c\r"))).filter("t != ''")
    return rows.select("doc_id", "row", "line_no", F.xxhash64("t", F.length("t")).alias("line"), "t")


def _followers(groups: DataFrame) -> DataFrame:
    """Lines that share a ``key`` with an earlier line that stays, and the first such line (``near``).

    The first line of all its groups stays, and the others of these groups go.
    That frees lines which had only such others before them, so it is
    repeated over what is left, until every line is decided.
    """
    found, left = [], stored(groups.select("key", "line", "place"), "line-groups")
    while True:
        first = left.groupBy("key").agg(F.min(F.struct("place", "line")).alias("first"))
        led = left.join(first, "key")
        kept = led.groupBy("line").agg(F.min(F.col("first.line") == F.col("line")).alias("stays")).filter("stays").select("line")
        # Groups whose first line stays, with all their lines.
        decided = led.select("key", "first", F.col("line").alias("other")).join(kept, F.col("first.line") == F.col("line"))
        decided = stored(decided.select("key", F.col("other").alias("line"), "first"), "decided-lines")
        found.append(decided.filter(F.col("first.line") != F.col("line")).groupBy("line").agg(F.min("first.line").alias("near")))
        left = stored(left.join(decided.select("line").distinct(), "line", "left_anti"), "line-groups")
        if left.isEmpty():
            return reduce(DataFrame.union, found)


def near_lines(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The lines to remove, each with an earlier line within one edit that stays.

    ``lines`` holds ``line`` (a hash) and ``t`` (its text), repeats included;
    ``places`` holds the first ``place`` of each ``line``.  Returns ``line``
    and ``near``.
    """
    # How a line may differ: a word replaced, as the shorter, or as the longer partner.
    size = F.size("words")
    roles = F.array(*(F.struct(F.lit(g).alias("grown"), F.lit(l).alias("longer")) for g, l in ((False, False), (True, False), (True, True))))
    hashed = F.transform(F.split("t", " +"), lambda w: F.xxhash64(w)).alias("words")
    # Short lines have no role; a filter on their size would split every line twice.
    parts = lines.select("line", hashed).select("line", "words", F.explode(F.when(size >= MIN_WORDS, roles)).alias("r"))
    parts = parts.select("line", "words", "r.*", F.xxhash64(size - F.col("r.longer").cast("int")).alias("key"))
    split = F.explode(_halves(F.col("words"), F.col("key"), F.col("grown"), F.col("longer"))).alias("h")
    # The first round moves index keys only; words follow for lines that have company.
    keys = stored(parts.select("line", "grown", "longer", split).select("line", "grown", "longer", "h.*"), "line-keys")
    first = stored(_with_company(keys).distinct(), "line-segments")
    texts = stored(
        lines.join(first.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.min("t").alias("t")), "line-texts"
    )
    words = texts.select("line", hashed)
    rest = F.expr("slice(words, start, length)").alias("words")
    current = first.join(words, "line").select("line", "grown", "longer", "key", rest)
    finished = []
    while True:
        current = stored(current, "line-segments")
        done = F.size("words") - F.col("longer").cast("int") <= F.when(F.col("grown"), 0).otherwise(1)
        finished.append(current.filter(done).select("key", "line"))
        current = current.filter(~done)
        if current.isEmpty():
            break
        halves = current.select("line", "grown", "longer", "words", split).select("line", "grown", "longer", "words", "h.*")
        current = _with_company(halves.withColumn("words", rest).drop("start", "length"))
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.union(more)
    links = _followers(groups.distinct().join(places, "line"))
    checked = links.join(words, "line").join(words.select(F.col("line").alias("near"), F.col("words").alias("near_words")), "near")
    return checked.filter(within_one_edit(F.col("words"), F.col("near_words"))).select("line", "near")


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that stood in the corpus before, in order of document id and line.

    Returns one row per distinct (``doc_id``, text) with its key ``row``,
    ``n_lines`` and ``removed``: line number from 0 and ``first_doc_id``, a
    document where the line or one near it stands earlier.  Blank lines never
    count.  Rows that repeat both id and text are one document; texts without
    any words are left out.
    """
    lines = _lines_of(docs)
    place = F.struct("doc_id", "row", "line_no")
    at = stored(lines.drop("t"), "lines")
    first = stored(at.groupBy("line").agg(F.min(place).alias("place")), "first-lines")
    near = near_lines(lines.select("line", "t"), first)
    near = near.join(first.select(F.col("line").alias("near"), F.col("place.doc_id").alias("near_doc")), "near").select(
        "line", "near_doc", F.lit(True).alias("is_near")
    )
    origins = first.join(near, "line", "left")
    repeats = F.col("is_near").isNotNull() | ~place.eqNullSafe(F.col("place"))
    origin = F.when(F.col("is_near"), F.col("near_doc")).otherwise(F.col("place.doc_id")).alias("first_doc_id")
    found = at.join(origins, "line").select("doc_id", "row", "line_no", F.when(repeats, F.struct("line_no", origin)).alias("found"))
    return found.groupBy("doc_id", "row").agg(
        F.countDistinct("line_no").alias("n_lines"), F.sort_array(F.collect_set("found")).alias("removed")
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that stood before, with the removed lines listed.

    ``text`` keeps its other lines as they are.  ``removed`` lists line
    number and ``first_doc_id`` of each removed line.  NULL and empty texts
    stay as they are; a column already named ``removed`` is replaced.
    """
    found = find_repeated_lines(docs).filter(F.size("removed") > 0).select("row", "removed")
    keyed = docs.drop("removed").withColumn("_row", F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit(""))))
    joined = keyed.join(found.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
    numbers = F.col("removed.line_no")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(numbers, i))
    return joined.withColumn("text", F.when(F.col("removed").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines of every document and where they stood first."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    key = F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit(""))).alias("row")
    found = find_repeated_lines(docs).drop("doc_id")
    nothing = F.array().cast("array<struct<line_no:int,first_doc_id:bigint>>")
    return docs.select("doc_id", key).join(found, "row", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", nothing).alias("removed")
    )
