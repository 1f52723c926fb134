"""The main text of web pages, found as the highest-scoring run of words and tags.

Every word of a page scores by the element it stands in and every tag costs something. Both
weights are learnt from pages that mark their article themselves (``<article>`` or
``<main>``): words of elements that are usually inside score up to 1, those of elements
usually outside down to -1, and tags cost more the more often they are outside. One scan
then finds the contiguous run of text blocks with the highest sum, on any page.

Elements that say what they are, such as navigation, forms, adverts or comments, are left
out before, so they don't remain where they stand inside the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_PAGES = 2_000  # about as many pages are read for the weights
FEATURES = 5_000  # elements and tags with a weight of their own, the most frequent ones
EXPECTED_WORDS = 0.75  # share of words assumed to be content in an element never seen
EXPECTED_TAGS = 0.95
TAG_COST = 4.0

# Elements without text that a reader sees as such.
UNREAD = "script style title noscript template textarea select button iframe object svg canvas audio video".split()
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
CLOSED_BY_NEXT = {"p", "li", "dd", "dt", "td", "th", "tr"}
# Elements beside the main text, by name and by the first word of their role, id or class.
ASIDES = {"nav", "aside", "footer", "form", "dialog", "menu"}
ASIDE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice"
    " overlay pager pagination popup promo recommended related respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
PAGE_HEADERS = {"header", "masthead"}  # beside the text only where they stand outside an article
MAIN = {"article", "main"}

TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(UNREAD)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:role|id|class)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block-level tags, and the tags since the block before."""

    element: str
    tags: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0  # words that are links
    inside: bool = False  # in an element that marks the article


def text_blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page outside of elements that say they are beside the main text."""
    open_blocks: list[tuple[str, str]] = [("html", "html")]
    opened: Counter = Counter()  # names in open_blocks, but for the first
    left_out, depth = "", 0  # the element being left out, and how many of its name are open
    main_depth, linked, at = 0, False, 0
    block, parts = Block("html"), []

    def finished() -> Block:
        block.text = " ".join("".join(parts).split())
        return block

    def add(raw: str) -> None:
        if raw and not left_out:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            block.linked += linked * len(text.split())

    for tag in TAGS.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        closing, name = bool(tag[2]), tag[3].lower()
        if left_out:
            main_starts = name in MAIN and not closing and not main_depth and not _aside_words(tag[4])
            if not main_starts:
                if name == left_out:
                    depth += -1 if closing else 1
                    left_out = left_out if depth else ""
                continue
            left_out = ""  # the main text can't be beside itself: a closing tag was missing
        if name not in BLOCKS:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                linked = not closing
            block.tags.append(name)
            continue
        yield finished()
        words = "" if closing else _aside_words(tag[4])
        shown = f"{name}.{words}" if words else name
        if closing:
            closes = opened[name] > 0
            while closes:
                last = open_blocks.pop()[0]
                opened[last] -= 1
                closes = last != name
        elif name in ASIDES or (words and name not in ("html", "body")) or (name in PAGE_HEADERS and not main_depth):
            left_out, depth = name, 1
        elif name != "hr":
            if open_blocks[-1][0] in CLOSED_BY_NEXT and (open_blocks[-1][0] in ("p", name)):
                opened[open_blocks.pop()[0]] -= 1
            open_blocks.append((name, shown))
            opened[name] += 1
        if name in MAIN and not left_out:
            main_depth = max(0, main_depth + (-1 if closing else 1))
        tags = [] if left_out else [f"/{name}" if closing else shown]
        block, parts = Block(open_blocks[-1][1], tags, inside=main_depth > 0), []
    add(page[at:])
    yield finished()


def _aside_words(attributes: str) -> str:
    """The first word of a role, id or class that tells an element beside the main text."""
    for values in NAMES.findall(attributes):
        for value in "".join(values).lower().split():
            first = re.split("[-_]", value)[0]
            if first in ASIDE_WORDS or first in PAGE_HEADERS:
                return first
    return ""


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum above 0; (0, 0) if there is none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


class Weights:
    """Scores of words and tags from how often each was inside and outside of marked articles."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.words, self.tags = {}, {}
        for name, (inside, outside) in counts.items():
            kind, expected = (self.tags, EXPECTED_TAGS) if name[0] == "<" else (self.words, EXPECTED_WORDS)
            kind[name] = (inside + 2 * expected) / (inside + outside + 2)

    def score(self, block: Block) -> tuple[float, float]:
        """What the tags before a block cost, and what its words add."""
        cost = sum(TAG_COST * (1 - self.tags.get(f"<{t}", EXPECTED_TAGS)) for t in block.tags)
        n = len(block.text.split())
        plain, linked = (self.words.get(f"{block.element}{x}", EXPECTED_WORDS) for x in ("", " a"))
        return -cost, (n - block.linked) * (2 * plain - 1) + block.linked * (2 * linked - 1)

    def main_text(self, page: str | None) -> str:
        blocks = list(text_blocks(page or ""))
        start, end = best_run([s for b in blocks for s in self.score(b)])
        return "\n\n".join(b.text for b in blocks[start // 2 : (end + 1) // 2] if b.text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch["html"]:
            blocks = list(text_blocks(page.as_py() or ""))
            if not any(b.inside for b in blocks):
                continue
            for b in blocks:
                counts = inside if b.inside else outside
                counts.update(f"<{t}" for t in b.tags)
                counts[b.element] += len(b.text.split()) - b.linked
                counts[f"{b.element} a"] += b.linked
    names = sorted(inside.keys() | outside.keys())
    columns = [names, [inside[n] for n in names], [outside[n] for n in names]]
    types = [pa.string(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["name", "inside", "outside"])


def fit(pages: DataFrame, train_pages: int = TRAIN_PAGES) -> Weights:
    """Weights from a sample of about ``train_pages`` pages (html), chosen by a hash of the page.

    Pages that don't mark an article are skipped; without any that do, every element gets
    the expected weight. The ``FEATURES`` most frequent elements and tags get their own.
    """
    total = max(1, pages.count())
    share = F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, train_pages / total)) + 1
    counts = pages.select("html").where(share).mapInArrow(_count_features, "name string, inside bigint, outside bigint")
    sums = counts.groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(FEATURES).collect()
    return Weights({r.name: (r.inside, r.outside) for r in rows})


def main_texts(pages: DataFrame, weights: Weights) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space inside a block is one blank, and blocks are
    joined by an empty line. A page that is null, empty or has no run above 0 gives an empty
    text; markup that never ends counts up to the end of the page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [weights.main_text(page.as_py()) for page in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(run, schema)
