"""Page parsing, the network's gradient, and accuracy on pages not learned from.  The pages below are made up."""

import os

import numpy as np

from maplens.llm import main_text
from maplens.llm.html_blocks import page_blocks


def texts(source):
    return [b.text for b in page_blocks(source)]


def test_blocks_of_untidy_pages():
    assert texts("<p>a <b>b<br>c<p>d &amp; e&nbsp;f&copy;") == ["a b c", "d & e f©"]
    assert texts("x<script>if (a<b) '</p>'</script>y<!-- <p>no</p> -->z<style>p{}</style>") == ["xyz"]
    assert texts("<ul><li>one<li>two<ul><li>in</ul><li>three</ul>") == ["one", "two", "in", "three"]
    assert texts("1 < 2 <a title='>'>link</a> <p>cut <fo") == ["1 < 2 link", "cut"]
    assert texts("<title>no</title><TABLE><TR><TD>a<TD>b</TABLE>") == ["a", "b"]
    assert texts("") == texts("<p> \n </p>") == texts("<!-- open") == []
    block = page_blocks("<div class='Side-Bar x'><a href=1>ab</a> cd</div>")[0]
    assert block == (("div", ".side", ".bar", ".x"), "ab cd", 0.5)
    assert [b.path for b in page_blocks("<article><p>a</article><footer>b")] == [("article", "p"), ("footer",)]


def test_very_long_pages_take_linear_time():
    assert len(texts("<p>word <b>" * 200_000)) == 200_000
    assert texts("<a '" * 100_000 + "end") == []


def test_gradient_equals_small_changes():
    random = np.random.default_rng(0)
    labeller = main_text.Labeller()
    pages = [[(list(random.integers(0, 50, 3)), list(random.integers(0, 50, k)), [1, 14]) for k in range(n)] for n in (1, 4, 3)]
    labels = random.integers(0, 2, 8).astype(float)

    def loss():
        chance = np.concatenate(labeller.predict(pages))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for name, gradient in labeller.gradient(pages, labels).items():
        weights = labeller.weights[name]
        for place in zip(*(i[:: max(1, len(i) // 5)] for i in np.nonzero(gradient))):
            before = weights[place]
            weights[place] = before + 1e-5
            more = loss()
            weights[place] = before - 1e-5
            less = loss()
            weights[place] = before
            assert abs((more - less) / 2e-5 - gradient[place]) < 1e-7, name


def test_articles_of_pages_not_learned_from(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    learned, others = pages.filter("page_id % 2 = 0"), pages.filter("page_id % 2 = 1").withColumn("text", pages.url)
    labeller = main_text.train_labeller(learned)
    rows = main_text.extract_main_text(others.select("text", "page_id", "html", "url"), labeller).collect()
    sources = {r.page_id: r.html for r in others.collect()}
    right = [r.text == "\n\n".join(b.text for b in page_blocks(sources[r.page_id]) if "article" in b.path) for r in rows]
    assert len(right) == len(sources) and np.mean(right) > 0.97

    # Pages of other builds, many without telling names.
    random = np.random.default_rng(5)
    long = [[b.text for b in page_blocks(source) if "article" in b.path] for source in sources.values()]
    made_up = [main_text.made_up_page(random, own, main_text.PHRASES + long[0]) for own in long]
    words = main_text.Words()
    chances = labeller.predict([[main_text.features(b, words) for b in blocks] for blocks, _ in made_up])
    assert np.mean(np.concatenate([(c >= 0.5) == own for c, (_, own) in zip(chances, made_up)])) > 0.95

    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "<p>")], "page_id long, html string")
    assert [r.text for r in main_text.extract_main_text(odd, labeller).collect()] == [""] * 4
    assert main_text.train_labeller(odd) is None
    assert [r.text for r in main_text.extract_main_text(odd, None).collect()] == [""] * 4
    assert main_text.extract_main_text(odd.limit(0), labeller).collect() == []
