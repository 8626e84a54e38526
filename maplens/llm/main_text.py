"""Main text of web pages, found by a recurrent network over their blocks.

A page is read as the sequence of its text blocks.  Each block is a vector of
the elements around it and of its hashed words.  A bidirectional LSTM reads the
sequence both ways, so that the verdict on a block depends on the whole page.

The network learns from a bounded sample of pages that mark their article
themselves.  Most pages don't, so it also sees the same texts in made-up pages
with other elements, random class names or none, and with menus, notices,
adverts, forms and comments between them.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maplens.llm.common import packed, read_table
from maplens.llm.html_blocks import Block, page_blocks

# Pages to learn from, and the longest of them in characters.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 100_000
EPOCHS, BATCH, RATE = 12, 32, 0.01
# How fast word vectors shrink that are seldom seen.
FORGET = 1.0
NAMES, WORDS = 1 << 12, 1 << 13
NAME_SIZE, WORD_SIZE, MARK_SIZE, STATES = 24, 12, 8, 24
MARKS = 32
MAIN = {"article", "main"}
ASIDE = {"nav", "aside", "footer", "form"}


class Words(dict):
    """Place of each word in the table of word vectors."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = zlib.crc32(word.encode(errors="replace")) % WORDS
        return found


def features(block: Block, words: Words) -> tuple[list[int], list[int], list[int]]:
    """Hashed element names (the innermost also by itself), hashed words, and marks of shape."""
    names = [zlib.crc32(n.encode()) % NAMES for n in {*block.path, *(f"{n} inside" for n in block.path[-2:])}]
    found = block.text.lower().split(" ")
    length = min(len(found).bit_length(), 11)
    marks = [length, 12 + int(block.linked * 4), 17 + (block.text[-1] in ".!?:;…。！？"), 19 + min(len(block.path) // 3, 5)]
    return names, list(map(words.__getitem__, found)), marks


class Bags:
    """Means of table rows for many blocks at once."""

    def __init__(self, bags: list[list[int]]):
        self.ids = np.fromiter((i for bag in bags for i in bag), np.int64)
        self.sizes = np.array([len(b) for b in bags])
        self.of = np.repeat(np.arange(len(bags)), self.sizes)

    def mean(self, table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.sizes), table.shape[1]))
        full = self.sizes > 0
        if full.any():
            out[full] = np.add.reduceat(table[self.ids], (np.cumsum(self.sizes) - self.sizes)[full])
        return out / np.maximum(self.sizes, 1)[:, None]

    def gradient(self, table: np.ndarray, mean: np.ndarray) -> np.ndarray:
        out = np.zeros_like(table)
        np.add.at(out, self.ids, (mean / np.maximum(self.sizes, 1)[:, None])[self.of])
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_sequence(x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States of an LSTM over ``x`` (steps, pages, values), and what its gradient needs."""
    h = c = np.zeros((x.shape[1], STATES))
    out, steps = np.zeros((*x.shape[:2], STATES)), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h, np.ones((len(h), 1))], axis=1)
        z = joined @ weights
        gates, new = _sigmoid(z[:, : 3 * STATES]), np.tanh(z[:, 3 * STATES :])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, (f * c + i * new) * mask[t]
        squashed = np.tanh(c)
        h = o * squashed * mask[t]
        out[t] = h
        steps.append((joined, i, f, o, new, before, squashed))
    return out, steps


def sequence_gradient(d_out: np.ndarray, steps: list, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and weights of ``read_sequence``."""
    width = weights.shape[0] - STATES - 1
    d_x, d_weights = np.zeros((*d_out.shape[:2], width)), np.zeros_like(weights)
    d_h = d_c = np.zeros(d_out.shape[1:])
    for t in range(len(steps) - 1, -1, -1):
        joined, i, f, o, new, before, squashed = steps[t]
        d_h = (d_h + d_out[t]) * mask[t]
        d_c = (d_c + d_h * o * (1 - squashed**2)) * mask[t]
        d_z = np.concatenate(
            [d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=1
        )
        d_weights += joined.T @ d_z
        d_joined = d_z @ weights.T
        d_x[t], d_h, d_c = d_joined[:, :width], d_joined[:, width:-1], d_c * f
    return d_x, d_weights


class Labeller:
    """Decides for every block of a page whether it belongs to the main text."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        width = NAME_SIZE + WORD_SIZE + MARK_SIZE
        lstm = lambda: random.normal(0, 0.15, (width + STATES + 1, 4 * STATES))
        self.weights = {
            "names": random.normal(0, 0.3, (NAMES, NAME_SIZE)),
            "words": random.normal(0, 0.05, (WORDS, WORD_SIZE)),
            "marks": random.normal(0, 0.3, (MARKS, MARK_SIZE)),
            "forward": lstm(),
            "backward": lstm(),
            "out": random.normal(0, 0.15, 2 * STATES + 1),
        }

    def _run(self, pages: list[list[tuple]]):
        sizes = np.array([len(p) for p in pages])
        mask = (np.arange(sizes.max())[:, None] < sizes)[..., None].astype(float)
        page, step = np.repeat(np.arange(len(pages)), sizes), np.concatenate([np.arange(n) for n in sizes])
        bags = [Bags([block[k] for p in pages for block in p]) for k in range(3)]
        x = np.zeros((sizes.max(), len(pages), NAME_SIZE + WORD_SIZE + MARK_SIZE))
        x[step, page] = np.concatenate([b.mean(self.weights[k]) for b, k in zip(bags, ("names", "words", "marks"))], axis=1)
        forward, kept = read_sequence(x, mask, self.weights["forward"])
        backward, kept_back = read_sequence(x[::-1], mask[::-1], self.weights["backward"])
        states = np.concatenate([forward, backward[::-1], np.ones((*forward.shape[:2], 1))], axis=2)[step, page]
        return _sigmoid(states @ self.weights["out"]), (step, page, mask, bags, states, kept, kept_back)

    def predict(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """Chance of every block to belong to the main text; pages have one block at least."""
        chances, _ = self._run(pages)
        return np.split(chances, np.cumsum([len(p) for p in pages])[:-1])

    def gradient(self, pages: list[list[tuple]], labels: np.ndarray) -> dict[str, np.ndarray]:
        chances, (step, page, mask, bags, states, kept, kept_back) = self._run(pages)
        error = (chances - labels) / len(labels)
        found = {"out": states.T @ error}
        d_states = np.zeros((*mask.shape[:2], 2 * STATES))
        d_states[step, page] = error[:, None] * self.weights["out"][:-1]
        d_x, found["forward"] = sequence_gradient(d_states[..., :STATES], kept, mask, self.weights["forward"])
        d_back, found["backward"] = sequence_gradient(d_states[::-1, :, STATES:], kept_back, mask[::-1], self.weights["backward"])
        d_blocks = (d_x + d_back[::-1])[step, page]
        for bag, part, name in zip(bags, np.split(d_blocks, [NAME_SIZE, NAME_SIZE + WORD_SIZE], axis=1), ("names", "words", "marks")):
            found[name] = bag.gradient(self.weights[name], part)
        return found

    def fit(self, pages: list[list[tuple]], labels: list[list[bool]], epochs: int = EPOCHS, seed: int = 1) -> None:
        """Learn from labelled pages, by Adam over batches of pages of similar length."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        by_length = np.argsort([len(p) for p in pages], kind="stable")
        batches = [by_length[i : i + BATCH] for i in range(0, len(pages), BATCH)]
        n = 0
        for epoch in range(epochs):
            for b in random.permutation(len(batches)):
                n += 1
                # Now and then a block shows no words, so that few rare words decide nothing by themselves.
                hide = lambda block: block if random.random() < 0.6 else (block[0], [], block[2])
                own = [[hide(block) for block in pages[i]] for i in batches[b]]
                found = self.gradient(own, np.concatenate([np.asarray(labels[i], float) for i in batches[b]]))
                rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**n) / (1 - 0.9**n)
                for k, g in found.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
                self.weights["words"] *= 1 - FORGET * rate


# -- pages to learn from ------------------------------------------------------------

# Elements and names that pages commonly give to their parts.
PLACES = {
    "menu": ["nav", "nav ul li", "div .menu ul li", "ul .navbar li", "div .navigation", "div .breadcrumbs", "header nav ul li", "div .topbar", "header .menu ul li"],
    "header": ["header", "header .site", "div .header", "div .masthead", "div .banner", "div .logo"],
    "notice": ["div .cookie", "div .notice", "div .alert", "aside .notice", "div .consent", "div .warning", "div .message", "section .notice"],
    "advert": ["div .ad", "div .ads", "aside .ad", "div .advert", "div .sponsored", "div .promo", "section .banner .ad"],
    "sidebar": ["aside", "aside .sidebar", "div .sidebar", "div .widget", "aside ul li", "div .related ul li", "section .related li", "div .sidebar .widget"],
    "form": ["form", "form .newsletter", "div .subscribe form", "form .search", "div .login form", "form fieldset", "form button"],
    "comment": ["div .comments .comment p", "section .comments .comment", "div .comment p", "ol .comments li .comment", "section .comments p", "div .replies .comment .reply"],
    "footer": ["footer", "footer p", "div .footer", "footer ul li", "div .copyright", "footer .copyright"],
}
ARTICLES = ["article", "main", "main article", "div .content", "div .article", "div .post", "div .entry .content", "section .story", "div .main .content", "div .text", "div .body", ""]
PARTS = ["p"] * 8 + ["h2", "h3", "blockquote p", "ul li", "ol li", "pre", "td", "figcaption", "div"]
# Phrases that stand outside the main text of many pages.
PHRASES = (
    "Home;About us;Contact;Log in;Register;Search;Subscribe to our newsletter;Your e-mail address;Read more;Share this;Related articles;"
    "We use cookies to improve this site.;Accept all;Privacy policy;Terms of use;All rights reserved.;Advertisement;Sponsored;Leave a comment;"
    "Reply;Most read;Next;Previous;Menu;Skip to content;Follow us;Sitemap;Great post, thanks!;Sign up;Categories;Tags;Archive"
).split(";")


def made_up_page(random: np.random.Generator, main: list[str], other: list[str]) -> tuple[list[Block], list[bool]]:
    """Blocks of a page with the given article texts among parts made of other texts, and which are the article's."""
    pick = lambda options: options[random.integers(len(options))]
    style = random.integers(3)  # usual names, no names, or names that mean nothing

    def path(place: str) -> tuple[str, ...]:
        parts = place.split()
        if style == 1:
            parts = [p for p in parts if p[0] != "."]
        if style == 2:
            parts = [f".{random.integers(1 << 30):x}" if p[0] == "." else p for p in parts]
        return tuple(parts)

    def part(kind: str, around: tuple[str, ...]) -> list[tuple[Block, bool]]:
        inside = around + path(pick(PLACES[kind]))
        long = kind in ("comment", "advert", "notice")
        n = {"menu": 6, "sidebar": 5, "comment": 4, "footer": 3}.get(kind, 1)
        found = []
        for _ in range(random.integers(1, n + 1)):
            text = pick(other if random.random() < 0.6 else PHRASES)
            words = text.split(" ")
            text = text if long else " ".join(words[: random.integers(1, 9)])
            link = float(random.random() < 0.8) if kind in ("menu", "sidebar", "footer") else 0.0
            found.append((Block(inside, text, link), False))
        return found

    outer = ("html", "body", *(("div",) * random.integers(3)))
    maybe = lambda kind, chance, around=outer: part(kind, around) if random.random() < chance else []
    article = outer + path(pick(ARTICLES))
    page = maybe("notice", 0.3) + maybe("header", 0.5) + maybe("menu", 0.8) + maybe("advert", 0.4) + maybe("sidebar", 0.3)
    title = ("header", "h1") if random.random() < 0.3 else ("h1",)
    for i, text in enumerate(main):
        element = title if i == 0 and random.random() < 0.8 else tuple(pick(PARTS).split())
        page.append((Block(article + element, text, float(random.random() < 0.03)), True))
        if random.random() < 0.1 and style == 0:  # nothing else would tell it from the article
            page += part(pick(("advert", "form", "notice", "sidebar")), article)
    page += maybe("comment", 0.4, article if random.random() < 0.5 else outer)
    page += maybe("sidebar", 0.4) + maybe("form", 0.3) + maybe("menu", 0.1) + maybe("footer", 0.9)
    return [b for b, _ in page], [own for _, own in page]


def with_odd_lines(random: np.random.Generator, blocks: list[Block], own: list[bool]) -> tuple[list[Block], list[bool]]:
    """The page with some article blocks cut to a word or two, or replaced by a usual phrase.

    Articles hold such lines too, and only what stands around tells them apart.
    """

    def odd(text: str) -> str:
        words = text.split(" ")
        return PHRASES[random.integers(len(PHRASES))] if random.random() < 0.5 else " ".join(words[-random.integers(1, 4) :])

    return [b._replace(text=odd(b.text)) if is_own and random.random() < 0.2 else b for b, is_own in zip(blocks, own)], own


def marks_article(block: Block) -> bool:
    """Whether a page itself says that a block belongs to its article."""
    return bool(MAIN & set(block.path)) and not ASIDE & set(block.path)


def train_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Labeller | None:
    """Fit a labeller on ``sample`` pages at most, spread over the table by a hash; None if there is no text."""
    # Twice as many are picked as needed, since some have no text or are too long.
    share = min(1.0, 2 * sample / max(pages.count(), 1))
    picked = F.pmod(F.xxhash64(*pages.columns), F.lit(1_000_000_000)) < int(share * 1_000_000_000)
    short = pages.filter(picked & (F.length("html") > 0) & (F.length("html") <= SAMPLE_CHARS)).select("html")
    found = [page_blocks(r.html) for r in short.limit(sample).collect()]
    found = [blocks for blocks in found if blocks]
    if not found:
        return None
    random = np.random.default_rng(1)
    examples = [(blocks, [marks_article(b) for b in blocks]) for blocks in found if any(map(marks_article, blocks))]
    texts = [[b.text for b in blocks if marks_article(b)] or [b.text for b in blocks] for blocks in found]
    other = [b.text for blocks in found for b in blocks if not marks_article(b)] or PHRASES
    sentences = [s + "." for own in texts for s in own[-1].split(". ")[:2]]
    made_up = [made_up_page(random, texts[random.integers(len(texts))], other + sentences) for _ in range(2 * sample)]
    words = Words()
    examples += [with_odd_lines(random, *e) for e in examples + made_up[:sample]] + made_up[sample:]
    examples = [([features(b, words) for b in blocks], own) for blocks, own in examples]
    labeller = Labeller()
    labeller.fit([b for b, _ in examples], [own for _, own in examples])
    return labeller


def extract_main_text(pages: DataFrame, labeller: Labeller | None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to the other columns of ``pages``.

    Blocks are joined by an empty line.  Pages without text, NULL ones among
    them, give an empty text.  A column already named ``text`` is replaced,
    and repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(packed(labeller))
    carried = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_labeller, words = pickle.loads(shared.value), Words()
        for batch in batches:
            blocks = [page_blocks(source.as_py() or "") for source in batch.column(len(carried))]
            texts = [""] * len(blocks)
            by_length = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
            while by_length:
                # Fewer pages at a time where they are long.
                own = by_length[-max(1, min(64, 20_000 // len(blocks[by_length[-1]]))) :]
                del by_length[-len(own) :]
                chances = own_labeller.predict([[features(b, words) for b in blocks[i]] for i in own])
                for i, chance in zip(own, chances):
                    texts[i] = "\n\n".join(b.text for b, c in zip(blocks[i], chance) if c >= 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*carried, "text"])

    schema = T.StructType([*(pages.schema[c] for c in carried), T.StructField("text", T.StringType())])
    return pages.select(*carried, F.col("html").alias("_html")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    found = extract_main_text(pages.select("page_id", "url", "html"), train_labeller(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
