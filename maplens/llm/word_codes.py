"""Token ids of words, kept for reuse while one task reads its documents.

Vocabularies that never merge across white space give every word the same
ids wherever it stands.  Corpora repeat most of their words, so looking ids
up is many times faster than encoding each text anew.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Words remembered at a time (about 200 bytes each); then the table starts over.
CACHE_WORDS = 600_000


class WordCodes:
    """Maps words (UTF-8 bytes without white space) to little-endian 32-bit ids."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], limit: int = CACHE_WORDS):
        self._encode, self._limit = encode, limit
        self._known: dict[bytes, bytes] = {}

    def of(self, words: list[bytes]) -> bytes:
        """Ids of the words one after another."""
        known = self._known
        new = list(set(words).difference(known))
        if new:
            if len(known) + len(new) > self._limit:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self._encode(new)))
        return b"".join(map(known.__getitem__, words))


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def lower_case_encoder(vocabulary: str) -> Callable[[list[bytes]], Iterable[bytes]]:
    """Encoder of words for a lower-case BPE vocabulary with ``</w>`` word ends.

    Merging runs in a faster library than the one the file is made for: a
    blank, which never occurs inside a word, takes the place of the word end.
    Words that may hold a special token go to the file's own library.
    """
    own = Tokenizer.from_str(vocabulary)
    spec = json.loads(vocabulary)
    alphabet, special = byte_alphabet(), {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix("</w>")
            ranks[bytes(alphabet[c] for c in body) + b" " * (body != token)] = rank
    merges = tiktoken.Encoding("word-ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^ \p{L}\p{N}]+")
    ends_word = np.zeros(max(ranks.values()) + 1, bool)
    ends_word[[r for t, r in ranks.items() if t.endswith(b" ")]] = True

    def normal(words: list[bytes]) -> list[str]:
        joined = b" ".join(words).decode()
        texts = (joined.lower() if joined.isascii() else own.normalizer.normalize_str(joined)).split(" ")
        # A word may hold white space beyond ASCII, which becomes a blank.
        return texts if len(texts) == len(words) else [own.normalizer.normalize_str(w.decode()) for w in words]

    def encode(words: list[bytes]) -> list[bytes]:
        marked = [w for w in words if b"<|" in w and any(s in w.decode() for s in special)]
        if marked:
            own_ids = {w: np.array(own.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes() for w in marked}
            rest = [w for w in words if w not in own_ids]
            own_ids.update(zip(rest, encode(rest)))
            return [own_ids[w] for w in words]
        if not words:
            return []
        parts = [[t] if t.isalpha() else pieces.findall(t) for t in normal(words)]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.array(merges.encode_ordinary("".join(" ".join(p) + " " for p in parts if p)), "<u4")
        # Where each piece ends among the ids, then where each word does, in bytes.
        piece_ends = np.concatenate([[0], np.flatnonzero(ends_word[ids]) + 1])
        word_ends = (4 * piece_ends[np.concatenate([[0], np.cumsum(counts)])]).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(word_ends, word_ends[1:])]

    return encode


def piece_encoder(model: bytes) -> Callable[[list[bytes]], Iterable[bytes]]:
    """Encoder of words for a sentence-piece vocabulary."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(words: list[bytes]) -> list[bytes]:
        found = processor.encode([w.decode() for w in words], num_threads=1)
        return [np.array(ids, "<u4").tobytes() for ids in found]

    return encode
