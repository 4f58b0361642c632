"""The page model is held to pages it was not trained on, and to layouts it never saw."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import jobs, main_text

# A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a> The Site</header>
<div class="cookie-notice">We use cookies on this site.</div><ul class=menu><li><a href=a>News</a><li><a href=b>Sport</a></ul>
<main><h1>A &amp; B</h1><p>First   paragraph of the<br>story, with <b>bold</b> words.<p>Second one &lt;here&gt; ends.
<div class="advert">Buy now, it is cheap today.</div><aside>See also this</aside><p>Short.</p></main>
<section id="comments"><p>I really liked this article, thanks for writing it all down.</p></section>
<form><label>Name</label><textarea>Say something</textarea></form><footer>&copy; Site</footer><script>var a = "<p>no</p>";</script></body>"""


def test_unseen_layout():
    model = main_text.train([])
    blocks = main_text.leaf_blocks(PAGE)
    kept = [b.text for b, keep in zip(blocks, model.decode(main_text.describe(blocks))) if keep]
    assert kept == ["A & B", "First paragraph of the story, with bold words.", "Second one <here> ends.", "Short."]


def test_held_out_pages(spark, sf001):
    pages = jobs.read_table(spark, sf001, "pages").withColumn("doc_id", jobs.document_of_page(F.col("url")))
    known = pages.join(jobs.read_table(spark, sf001, "documents").select("doc_id", "text"), "doc_id")
    model = main_text.fit_pages(known.where("page_id % 2 = 0"))
    rows = known.where("page_id % 2 = 1").select("text", main_text.main_text(F.col("html"), model).alias("got")).collect()
    hits = [" ".join(r["text"].split()) in " ".join(r["got"].split()) and len(r["got"]) <= len(r["text"]) + 80 for r in rows if r["text"]]
    assert len(hits) > 50 and sum(hits) >= 0.95 * len(hits)


def test_odd_pages(spark):
    model = main_text.train([])
    odd = [None, "", "<<<>", "<p>" * 3000 + "deep", "<script>never closed", "<article>" + "word " * 50_000]
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in rows.select("page_id", main_text.main_text(F.col("html"), model).alias("text")).collect()}
    assert got[0] == got[1] == got[4] == "" and got[5] == ("word " * 50_000).strip()


def extracted(html, model):
    blocks = main_text.leaf_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, model.decode(main_text.describe(blocks))) if keep)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    pages = jobs.read_table(spark, sf001, "pages").withColumn("doc_id", jobs.document_of_page(F.col("url")))
    return main_text.fit_pages(pages.join(jobs.read_table(spark, sf001, "documents").select("doc_id", "text"), "doc_id"))


STORY = "<h1>A quiet harbour</h1><p>Boats lie in the harbour until the morning comes.</p><p>Then they leave, one after the other.</p>"
PLAIN = "A quiet harbour\nBoats lie in the harbour until the morning comes.\nThen they leave, one after the other."


@pytest.mark.parametrize("html", [
    f'<body><div class="site has-sidebar">{STORY}</div></body>',
    f'<body><div class="post social-share">{STORY}</div></body>',
    f'<body><article class="legal">{STORY}</article></body>',
    f'<form id="aspnetForm">{STORY}</form>',
    f'<div class="page with-comments"><nav><a href="/">Home</a></nav><div class="entry">{STORY}</div><footer>&copy; Harbour</footer></div>',
    f'<div id="sidebar-left-layout"><div class="sidebar"><ul><li><a href="/a">News</a></li></ul></div>{STORY}</div>',
    f'<main>{STORY}</main><section id="comments"><article class="comment"><p>What a lovely story, I have read it twice.</p></article></section>',
    f'<article><script src="a.js"/>var x=1;</script>{STORY}</article>',
    f'<article>{STORY}<aside>Read this next.</aside></article><div class="newsletter"><p>Sign up for more stories like this one.</p></div>',
])
def test_wrappers_do_not_hide_the_article(trained, html):
    assert extracted(html, trained) == PLAIN
    assert extracted(html, main_text.train([])) == PLAIN


def test_formulas_stay_in_their_sentence(trained):
    html = "<article><h1>Sums</h1><p>We know that <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds for every case here.</p></article>"
    assert extracted(html, trained) == "Sums\nWe know that a=2 holds for every case here."


def test_decoding_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(3)
    for n in range(1, 8):
        chain = main_text.Chain(rng.normal(size=3), rng.normal(size=(2, 2)))
        rows = rng.normal(size=(n, 3))

        def score(labels):
            return sum(rows[i] @ chain.weights for i in range(n) if labels[i]) + sum(chain.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=n), key=score)
        assert tuple(chain.decode(rows).astype(int)) == best


def test_no_pages_give_no_rows(spark):
    empty = spark.createDataFrame([], "page_id long, html string, text string")
    model = main_text.fit_pages(empty)
    assert empty.select(main_text.main_text(F.col("html"), model)).count() == 0
