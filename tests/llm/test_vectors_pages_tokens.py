"""Nearest vectors, page text and token counts on small made-up rows."""

import os
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanecast.llm.neighbours import nearest_vectors
from lanecast.llm.pages import main_text, text_blocks
from lanecast.llm.tokens import count_tokens


def test_nearest_vectors_match_all_pairs(spark):
    values = np.random.default_rng(0).normal(size=(3000, 16))
    values[7] = values[8] = values[50]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16), (3, values[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), block=1000, least=100).orderBy("query_id", "rank").collect()
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        best = set(np.argsort(-scores, kind="stable")[:5].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 270
    assert [r.vec_id for r in found if r.query_id == 50][:2] == [7, 8]
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_nearest_vectors_have_the_usual_length(spark):
    first = spark.range(40).orderBy(F.xxhash64("id")).first().id
    values = np.random.default_rng(0).normal(size=(40, 8)).tolist()
    vectors = spark.createDataFrame([(i, v[:3] if i == first else v) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors).collect()
    assert {r.query_id for r in found} == set(range(40)) - {first} and len(found) == 39 * 5


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First   paragraph<br>goes on &#8211; here.<p>Short.</article>
    <div class="comments"><p>I was here first, said the reader of this page.</p></div><footer>Imprint</footer><script>x("<p>no</p>")</script></body>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=/>Home</a>"), (1, "u", page), (5, "u", "<p title='>unclosed")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = [r.text for r in sorted(found, key=lambda r: r.page_id)]
    assert text[:5] == ["A & B\n\nFirst paragraph goes on – here.\n\nShort."] * 2 + [""] * 3 and len(text) == 6


def test_page_text_in_wrappers_that_look_like_furniture(spark):
    article = "<h1>Harbour news</h1><p>The ferry leaves an hour later from Monday on, since the tide is low in the morning.</p><p>Tickets stay valid.</p>"
    comments = "<div id=comments>" + "<article class=comment-body><p>I have taken this ferry for many years and it was never late before.</p></article>" * 4 + "</div>"
    plain = "<p>" + "The ferry leaves an hour later from Monday on, since the tide is low. " * 5 + "</p>"
    pages = [f"<form action=/><nav><a href=/>Home</a></nav>{article}<div class=footer>Imprint of the harbour office</div></form>"]
    pages += [f"<div class='content has-sidebar'>{article}</div>", f"<article class='post comments-open'>{article}</article>", f"<div class='sidebar-right'><main>{article}</main></div>"]
    pages += [f"<article>{article}</article>{comments}", f"<form>{plain}</form>"]
    found = main_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    text = [r.text for r in sorted(found, key=lambda r: r.page_id)]
    expected = "\n\n".join(re.findall(r"<(?:h1|p)>([^<]+)", article))
    assert text == [expected] * 5 + [plain[3:-5]]


def test_links_in_articles_stay_and_plain_footers_go(spark):
    links = ", ".join(f"<a href=/{i}>the {w} garden</a>" for i, w in enumerate(("old", "new", "north", "south", "royal")))
    body = f"<p>Five gardens open their gates to visitors on the first weekend of May.</p><p>They are {links}.</p><ul><li><a href=/map>Map of all gardens</a></li><li><a href=/bus>Buses</a></li></ul><p>Dogs have to stay outside, but there is shade and water for them at every gate.</p>"
    menu, footer = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>", "<div class=bottom>Garden Weekly, Park Lane 3, all rights reserved.</div>"
    pages = [f"{menu}<article><h1>Open gardens</h1>{body}</article>{footer}", f"{menu}<div class=text><h1>Open gardens</h1>{body}</div>{footer}", f"{menu}<div class='post social-post'><h1>Open gardens</h1>{body}</div>{footer}"]
    found = main_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    expected = ["Open gardens", *(re.sub("<[^>]*>", "", b) for b in re.findall(r"<(?:p|li)>(.*?)</(?:p|li)>", body))]
    assert [r.text.split("\n\n") for r in sorted(found, key=lambda r: r.page_id)] == [expected] * 3


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert len(text_blocks("<div>word " * 50_000)) == 50_000 and len(text_blocks("<div>word</section>" * 50_000)) == 50_000
    assert time.process_time() - start < 20


def test_token_counts_and_cache(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello world, it's 2024!", None, "", "a<|endoftext|>b", "日本    x\n\n  y", "Hello world, it's 2024!", "z" * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(file)
    cache = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    for _ in range(2):
        counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, file, cache).collect()}
        assert counts == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


@pytest.mark.parametrize("point", ["\u0085", "᠎", " ", "\U0001f600", "̀"])
def test_token_counts_agree_on_rare_characters(point):
    from lanecast.llm.tokens import counter

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        definition = f.read()
    text = f"a{point}b {point}{point} 1{point}  {point} 's"
    assert counter(definition)(text) == len(Tokenizer.from_str(definition.decode()).encode(text, add_special_tokens=False).ids)
