"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its
words and link density, those of the blocks before and after it, and where in
the page it lies.  A decision tree, trained on a few labelled pages,
keeps or drops it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.words import slices

# Elements whose content is never text of the page, and elements that end a block.
HIDDEN = "script|style|title|noscript|template|svg|textarea|select|button|iframe|object"
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SECTION = frozenset("article aside details dialog div footer form header main menu nav section ul ol".split())
SIDE = frozenset("aside dialog footer form menu nav".split())
# Words in a class or id that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# Names that tell the state of a page or article, not what the element holds.
STATE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)
_DROP = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass(eq=False)
class Part:
    """A part of the page, with the unlinked words and the article starts that came before it and, once closed, lie in it."""

    name: str
    side: bool
    parent: Part | None
    words: int = 0
    leads: int = 0
    # Whether the part, or one around it, is page furniture; an article or main element; and the smallest that holds the article.
    furniture: bool = False
    article: bool = False
    holds: bool = False


@dataclass
class Block:
    text: str
    words: int
    links: int
    part: Part
    heading: bool
    marked: bool

    @property
    def density(self) -> float:
        return self.links / self.words


def _looks_aside(names: str) -> bool:
    """Whether classes and ids name page furniture; in "post social-post" the second only tells the kind of post."""
    plain = names.split()
    kinds = [name for name in plain if not (re.search(r"[_-]", name) and re.split(r"[_-]", name)[-1] in plain)]
    return bool(FURNITURE.search(STATE.sub(" ", " ".join(kinds))))


def _cut(page: str) -> tuple[list[Block], list[Part]]:
    """The blocks and the parts of a page in order; the first part is the whole page."""
    whole = Part("", False, None)
    parts, open_parts, blocks = [whole], [whole], []
    open_names: Counter[str] = Counter()
    held: list[str] = []
    linked: list[str] = []
    link = marked = heading = False
    words = starts = at = 0
    page = _DROP.sub(" ", page)

    def end_block() -> None:
        nonlocal words
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            block = Block(text, text.count(" ") + 1, len("".join(linked).split()), open_parts[-1], heading, marked)
            words += max(0, block.words - block.links)
            blocks.append(block)
        held.clear()
        linked.clear()

    def close_part() -> None:
        part = open_parts.pop()
        open_names[part.name] -= 1
        part.words, part.leads = words - part.words, starts - part.leads

    for tag in _TAG.finditer(page):
        held.append(page[at : tag.start()])
        if link:
            linked.append(held[-1])
        at = tag.end()
        end, name, rest = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if name == "a":
            link = not end
        elif name == "br":
            held.append(" ")
        elif name in BLOCK:
            end_block()
            heading = not end and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            marked = not end and "data-keep" in rest
            begins = not end and name == "h1"
            if name in SECTION and not end:
                named = _looks_aside(" ".join("".join(m) for m in _NAMES.findall(rest)))
                outside = name == "header" and not (open_names["article"] or open_names["main"])
                part = Part(name, name in SIDE or outside or named, open_parts[-1], words, starts)
                parts.append(part)
                open_parts.append(part)
                open_names[name] += 1
                begins = name == "main" or name == "article" and not named
            elif name in SECTION and open_names[name]:
                before = open_names[name]
                while open_names[name] == before:
                    close_part()
            starts += begins
    held.append(page[at:])
    end_block()
    while open_parts:
        close_part()
    return blocks, parts


def text_blocks(page: str) -> list[tuple[str, list[float], bool]]:
    """Blocks of a page in order: text, features, and whether its tag is marked ``data-keep``.

    A form or named container that looks like furniture but holds most of the
    page's unlinked words, and the start of its article, wraps the page.
    """
    blocks, (whole, *parts) = _cut(page)
    holder = whole
    for part in parts:
        most = 2 * part.words > whole.words
        # Without any sign of where the article begins, a form must hold more than a few lines.
        begun = part.leads > 0 if whole.leads else part.name == "form" and part.words >= 50
        wraps = begun and most and part.name not in SIDE - {"form"}
        part.furniture = part.parent.furniture or part.side and not wraps
        part.article = part.parent.article or part.name in ("article", "main")
        if part.leads and most and not part.furniture:
            holder = part
    holder.holds = True
    for part in parts:
        part.holds = part.holds or part.parent.holds

    # Links between paragraphs of the article belong to it; those before and after are menus.
    prose = [i for i, b in enumerate(blocks) if b.words >= 8 and b.density < 0.3 and b.part.holds and not b.part.furniture]
    first, last = (prose[0], prose[-1]) if prose else (0, -1)
    around = [(0, 0.0), *((b.words, b.density) for b in blocks), (0, 0.0)]
    return [
        (b.text, [float(x) for pair in around[i : i + 3] for x in pair] + [float(x) for x in (b.part.furniture, b.part.article, b.heading, b.part.holds, first <= i <= last)], b.marked)
        for i, b in enumerate(blocks)
    ]


# Made-up pages whose article blocks carry data-keep.
LABELLED = (
    """<header><a href=/>Daily Post</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sports</a><li><a href=/c>Weather today</a></ul></nav>
    <div class="ad">Buy two lamps and get the third one for free this week.</div>
    <article><h1 data-keep>River town opens its new bridge</h1><p data-keep>The bridge over the river opened on Monday after four years of work, and hundreds of people walked across it in the first hour.</p>
    <p data-keep>It rained.</p><p data-keep>The old bridge will be closed for repairs until next spring, when cyclists will be able to use it again.</p><ul><li data-keep>Length: 300 metres<li data-keep>Cost: 12 million</ul></article>
    <aside><h3>Most read</h3><ul><li><a href=/1>Ten recipes for autumn</a><li><a href=/2>Local team wins again</a></ul></aside>
    <div id="comments"><p>Great news, I will cross it every day on my way to work from now on.</p><p>Finally!</p></div><footer>All rights reserved. Daily Post, Main Street 1.</footer>""",
    """<div class="cookie-notice">We use cookies to give you the best experience on our site. By staying here you agree to our use of them.</div>
    <div class="menu"><a href=/>Home</a> <a href=/blog>Blog</a> <a href=/about>About me</a></div>
    <div class="content"><h2 data-keep>Growing tomatoes on a balcony</h2><div data-keep>Tomatoes need six hours of sun, a deep pot and plenty of water, so choose the brightest corner of the balcony for them.</div>
    <div data-keep>Feed them every second week with <a href=/f>liquid fertiliser</a> from the first flowers until the end of the harvest in early autumn.</div>
    <blockquote data-keep>Patience is the best tool a gardener has, my grandmother used to say when the first frost came early.</blockquote></div>
    <div class="sidebar">About the author: she lives by the sea and writes about plants, food and long walks.</div>
    <form>Subscribe to the newsletter and never miss a post again. <input></form><div class="footer"><a href=/p>Privacy</a> <a href=/i>Imprint</a></div>""",
    """<table><tr><td><a href=1>Index</a></td><td><a href=2>Contents of all volumes</a></td><td><a href=3>Search</a></td></tr></table>
    <p data-keep>In the beginning the valley was covered by a lake, whose traces can still be seen in the layers of clay under the fields.</p>
    <p data-keep>Farmers settled here later than in the hills, since the ground stayed wet for most of the year and roads were few.</p>
    <p data-keep>Only the canal changed that, because it drained the fields and carried grain to the harbour towns in the north.</p>
    <p><a href=4>Next page</a> | <a href=5>Previous page</a></p><p>Contact us</p>""",
    """<main><h1 data-keep>Release notes</h1><p data-keep>This version fixes two faults.</p><pre data-keep>run --all</pre><p data-keep>See the <a href=/m>manual</a> for details.</p>
    <div class="share"><a href=/x>Share</a> Tell your friends about this release today</div><section class="related">You may also like our guide to faster builds and smaller images.</section></main>
    <footer><p>Made with care by a small team that loves simple tools and quiet evenings.</p></footer>""",
    """<h1 data-keep>On walking</h1><p data-keep>I walk to think, and I think best on roads that I already know by heart.</p><p data-keep>Nobody asks a walker for results.</p>
    <p data-keep>When the rain comes I turn back, make tea and write down what is left of the morning's ideas.</p>""",
    """<ul><li><a href=1>Start</a><li><a href=2>Archive of all letters</a><li><a href=3>Guest book</a></ul><h2 data-keep>Letter from the coast</h2>
    <p data-keep>Dear friends, the boats are back in the harbour and the whole village smells of tar and fresh paint again.</p><p data-keep>Come soon!</p>""",
    """<form id="aspnetForm"><div class="menu"><a href=/>Home</a> <a href=/n>News</a></div><div class="layout has-sidebar"><h1 data-keep>Library opens on Sundays</h1>
    <p data-keep>From next month on, readers can borrow and return books on Sundays between noon and six in the evening.</p><p data-keep>Entry is free.</p></div>
    <div class="sidebar">Visit our small shop for cards, maps and pens.</div></form>""",
    """<div class="top"><a href=/>Trail Notes</a> <a href=/m>Maps</a></div><article><h1 data-keep>Walks around the lake</h1><p data-keep>The shore is quiet in autumn, and most of the paths are dry until the end of October.</p>
    <p data-keep>We liked <a href=1>the mill path</a>, <a href=2>the old railway line</a>, <a href=3>the heron bridge</a>, <a href=4>the south shore</a> and <a href=5>the chapel hill</a>.</p>
    <ul><li data-keep><a href=6>Map of the northern shore</a><li data-keep><a href=7>Bus times</a><li data-keep><a href=8>Where to eat</a></ul><p data-keep>Take a torch with you, because it gets dark early in the woods behind the chapel.</p></article>
    <div class="bottom">Printed with green power by Trail Notes, Hill Road 4, second floor.</div>""",
    """<ul><li><a href=/>Start</a><li><a href=/r>All recipes</a></ul><div class="text"><h1 data-keep>Bread without kneading</h1><p data-keep>Mix flour, water, salt and a little yeast in the evening and let the dough rest until morning.</p>
    <p data-keep><a href=1>Rye flour</a>, <a href=2>spelt flour</a> and <a href=3>whole wheat flour</a> also work.</p><ul><li data-keep><a href=4>A table of flours</a><li data-keep><a href=5>How to store yeast</a></ul>
    <p data-keep>Bake it in a hot pot with the lid on for half an hour, then without the lid until it is brown.</p></div><div class="last">Kitchen Letters is made by three friends in a small town.</div><div>Write to us</div>""",
    """<div data-keep>The office is closed this week, because the heating has to be repaired before the winter.</div>""",
)


def _rule(lines: list[str], features: Column) -> Column:
    """The printed form of a decision tree as a column expression."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]) > 0.5)
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _rule(lines, features)
    lines.pop(0)
    return F.when(features[int(feature)] <= float(bound), low).otherwise(_rule(lines, features))


def block_classifier(spark: SparkSession, depth: int = 6) -> str:
    """A decision tree fitted on the labelled pages, in printed form."""
    rows = [(features, float(keep)) for page in LABELLED for _, features, keep in text_blocks(page)]
    table = spark.createDataFrame(rows, "values array<double>, label double").coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table.select(array_to_vector("values").alias("features"), "label"))
    return tree.toDebugString


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    ``text`` joins the kept blocks in page order by an empty line.  White
    space in a block is one space and character references are decoded.  A
    null or empty page, or one without article text, has an empty text.  Very
    long pages are read whole, in time linear in their length.
    Repeated rows are returned as often as they occur.  Other columns are
    ignored.
    """
    tree = [line for line in block_classifier(pages.sparkSession).splitlines()[1:] if line.strip()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))
        for piece in slices(batches, "html"):
            blocks = [[{"text": t, "features": f} for t, f, _ in text_blocks(page or "")] for page in piece.column("html").to_pylist()]
            yield pa.record_batch({"page_id": piece.column("page_id"), "url": piece.column("url"), "blocks": pa.array(blocks, kind)})

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"page_id {kind}, url string, blocks array<struct<text: string, features: array<double>>>")
    kept = F.filter("blocks", lambda block: _rule([*tree], block.features))
    return found.select("page_id", "url", F.array_join(F.transform(kept, lambda block: block.text), "\n\n").alias("text"))
