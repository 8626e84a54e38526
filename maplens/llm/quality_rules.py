"""Quality rules from how well a public vocabulary fits a text.

Running prose needs few tokens for its characters.  Noise, markup, encoded
data and endless repetition need unusually many or few, fall back to single
bytes, or use their tokens very unevenly.  What is usual differs by
language, so each language gets its own acceptance bands, taken from all of
its documents; plain rules on length and repetition come first.  Texts in rare
or unnamed languages are compared with others like them in the same script.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maplens.llm.common import read_table, stored, tokenizer_file
from maplens.llm.word_codes import WordCodes, piece_encoder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
# A band reaches this many quartile distances beyond the middle half of a language.
BAND_WIDTH = 3.5
# The middle half counts as at least this wide, so that uniform corpora keep ordinary variation.
LEAST_WIDTH = {"chars_per_token": 0.03, "fallback_share": 0.01, "token_entropy": 0.05}
# Bands widen for texts of fewer words than this.
STEADY_WORDS = 200

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, fallback_share double, token_entropy double, script string"
)


class Scripts(dict):
    """Script of each letter, by the first word of its Unicode name; empty for other characters."""

    def __missing__(self, letter: str) -> str:
        self[letter] = found = unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""
        return found


def main_script(text: str, script_of: Scripts) -> str:
    """Script of most letters of a text; empty without letters."""
    if text.isascii():
        return "LATIN" if re.search("[A-Za-z]", text) else ""
    scripts = Counter()
    for letter, n in Counter(text).items():
        scripts[script_of[letter]] += n
    del scripts[""]
    return min(scripts, key=lambda s: (-scripts[s], s), default="")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` words found more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for i in range(window):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(sums)
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[found] += 1
    starts[found + window] -= 1
    return int((np.cumsum(starts) > 0).sum())


def token_measures(ids: np.ndarray, chars: int, bytes_from: int, bytes_to: int) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens, and entropy of the tokens (1: all differ)."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    shares = counts[counts > 0] / len(ids)
    entropy = -(shares * np.log2(shares)).sum() / max(1.0, np.log2(len(ids)))
    fallback = counts[bytes_from:bytes_to].sum() / len(ids)
    return chars / len(ids), float(fallback), float(entropy)


def measure_texts(docs: DataFrame, model: bytes, carried: list[str]) -> DataFrame:
    """The ``carried`` columns of every row with a struct ``_m`` of the measures of its text."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    fallback = [i for i in range(vocabulary.get_piece_size()) if vocabulary.is_byte(i)] or [0]
    first, last = min(fallback), max(fallback) + 1
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c.split()[0] for c in MEASURES.split(", ")]
    kinds = [{"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[c.split()[1]] for c in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, scripts = WordCodes(piece_encoder(shared.value)), Scripts()
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1):
                text = text.as_py() or ""
                words = text.encode().split()
                chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
                lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
                ids = np.frombuffer(codes.of(words), "<u4")
                rows.append((
                    len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                    repeated_words(words), *token_measures(ids, chars, first, last), main_script(text, scripts),
                ))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            if rows:
                measured = pa.StructArray.from_arrays(columns, names)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], measured], [*carried, "_m"])

    fields = [docs.schema[c] for c in carried]
    schema = T.StructType([*fields, T.StructField("_m", T.StructType.fromDDL(MEASURES))])
    return docs.select(*carried, F.col("text").alias("_text")).mapInArrow(measure, schema)


def judge_texts(docs: DataFrame, model: bytes, carried: list[str]) -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to the measured rows of ``docs``.

    Bands come from all rows that pass the plain rules.  Texts in languages
    with less than a thousandth of them, or none named, share one band for
    each script, so there are never more than 1,000 bands besides those.
    """
    n = F.col("_m.n_words")
    base_failed = (n < MIN_WORDS) | (100 * F.col("_m.n_repeat_words") > MAX_REPEATED_PERCENT * n)
    carried = [*carried, *({"lang"} - set(carried))] if "lang" in docs.columns else carried
    measured = stored(measure_texts(docs, model, carried), "text-measures")
    measured = measured.withColumn("_base_failed", base_failed)
    language = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    measured = measured.withColumn("_language", language)

    passing = measured.filter(~F.col("_base_failed"))
    sizes = passing.groupBy("_language").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n").alias("total"))
    common = sizes.join(F.broadcast(total)).filter((F.col("n") * 1000 >= F.col("total")) & (F.col("_language") != "")).select("_language", F.lit(True).alias("_own"))
    band = F.when(F.col("_own"), F.concat(F.lit("language "), "_language")).otherwise(F.concat(F.lit("script "), "_m.script"))
    quartiles = [F.percentile_approx(f"_m.{m}", [0.25, 0.75], 2000).alias(f"_{m}") for m in LEAST_WIDTH]
    bands = passing.join(F.broadcast(common), "_language", "left").groupBy(band.alias("_band")).agg(*quartiles)

    # Short texts vary more, so their bands are wider.
    spread = BAND_WIDTH * F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest(n, F.lit(1))))
    inside = F.lit(True)
    for m, least in LEAST_WIDTH.items():
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        width = spread * F.greatest(high - low, F.lit(least))
        inside = inside & F.col(f"_m.{m}").between(low - width, high + width)
    return (
        measured.join(F.broadcast(common), "_language", "left")
        .withColumn("_band", band)
        .join(F.broadcast(bands), "_band", "left")
        .withColumn("_kept", ~F.col("_base_failed") & F.coalesce(inside, F.lit(True)))
    )


def keep_good_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of ``docs`` whose text passes the plain rules and its language's bands.

    Columns stay as they are.  NULL and empty texts have no words and are
    rejected; repeated rows are judged alike; an empty table stays empty.
    """
    judged = judge_texts(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir), docs.columns)
    return judged.filter("_kept").select(*docs.columns)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    judged = judge_texts(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang"])
    return judged.select("doc_id", "_m.*", F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "fallback_share", "token_entropy",
    )
