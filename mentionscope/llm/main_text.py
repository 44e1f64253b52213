"""Main text of web pages.

Standard-library parser events cut a page into blocks (paragraphs, headings, list items, cells).
Each block has a ratio of text to tags; the ratios are smoothed along the page with a Gaussian,
and one standard deviation divides text from page furniture. A region is an article, or
else the blocks of one container: if any of its blocks stands out, all of them belong to the text,
so short paragraphs between long ones stay. Parts whose element, role or class says that they
are menus, notices, adverts, forms or comments never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionscope.functions.html_extract import TolerantParser
from mentionscope.llm.rows import map_batches, read_table

#: Elements without readable text, and elements around the text of a page.
SKIPPED = set("head title script style noscript template svg math canvas object iframe audio video nav header footer "
              "aside form button select textarea dialog menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
             "thead tr ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = set("body div section td main article".split())
#: Words in class, id and role that mark such parts.
FURNITURE = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
                "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
                "newsletter notice pager pagination popup promo promoted promotion related search share sharing sidebar "
                "skip social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold the text of some pages in spite of such names, and how many of them, one in the other, are tried.
SUSPECTS, WRAPPERS = {"article", "section", "div", "form", "td"}, 5
#: On these elements such words tell about the page (a body "with comments"), not about the element.
WHOLE = {"html", "body", "main"}

SMOOTHING = 1.0  # of the Gaussian, in blocks
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING) ** 2)
_KERNEL /= _KERNEL.sum()


@dataclass
class TextBlock:
    text: str
    tags: int
    region: int
    in_article: bool


class BlockReader(TolerantParser):
    """Collects the blocks of a page; the work is in proportion to the page, however it is nested."""

    def __init__(self, exempt: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.exempt, self.elements = exempt, 0  # parts that are read although their names speak against it
        self.skipped: Counter[int] = Counter()  # characters in each part that was skipped for its name
        self.suspect = 0
        self.blocks: list[TextBlock] = []
        self.open: list[tuple[str, int, int]] = []  # name, region and article before it
        self.counts: Counter[str] = Counter()
        self.skipping = 0  # how deep the stack was when a skipped part began
        self.region = self.article = self.regions = 0
        self.pieces: list[str] = []
        self.tags = 1

    def flush(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(TextBlock(text, self.tags, self.article or self.region, bool(self.article)))
        self.pieces, self.tags = [], 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if self.open and self.open[-1][0] == "p":
                self.leave()
        elif tag == "br":
            self.pieces.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag in ("li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1][0] == tag:
            self.leave()
        self.open.append((tag, self.region, self.article))
        self.counts[tag] += 1
        self.elements += 1
        if self.skipping:
            return
        named = (tag == "form" or is_furniture(tag, attrs)) and self.elements not in self.exempt
        if (tag in SKIPPED - {"form"} and not (tag == "header" and self.article)) or named:
            self.skipping = len(self.open)
            self.suspect = self.elements if tag in SUSPECTS else 0
        elif tag in CONTAINERS:
            self.regions += 1
            self.region = self.regions
            if tag == "article" and not self.article:
                self.article = self.regions

    def leave(self) -> None:
        tag, self.region, self.article = self.open.pop()
        self.counts[tag] -= 1
        if len(self.open) < self.skipping:
            self.skipping = 0

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.flush()
        if self.counts[tag]:
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.pieces.append(data)
        elif self.suspect and self.open[-1][0] not in ("script", "style"):
            self.skipped[self.suspect] += len(data.strip())


def is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role names it as a part around the text."""
    if tag in WHOLE or tag in HEADINGS or not attrs:
        return False
    for name, value in attrs:
        if name == "hidden":
            return True
        if name in ("class", "id", "role") and value:
            for word in value.split():
                parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", word).lower())
                if parts and parts[0] not in ("has", "no", "with") and not FURNITURE.isdisjoint(parts):
                    return True
    return False


def content_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """The blocks of all regions in which some block's own and smoothed ratio reach one standard deviation."""
    if not blocks:
        return []
    ratios = np.array([len(b.text) / b.tags for b in blocks])
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), _KERNEL, mode="valid")
    level = np.minimum(ratios, smooth)
    high = level >= min(smooth.std(), level.max())
    chosen = {b.region for b, is_high in zip(blocks, high, strict=True) if is_high}
    articles = {b.region for b in blocks if b.in_article}
    return [b for b in blocks if b.region in (chosen & articles or chosen)]


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty if there is none."""
    if not html:
        return ""
    exempt: frozenset[int] = frozenset()
    while True:
        reader = BlockReader(exempt)
        reader.feed(html)
        reader.close()
        reader.flush()
        blocks = content_blocks(reader.blocks)
        if blocks or not reader.skipped or len(exempt) == WRAPPERS:
            return "\n".join(b.text for b in blocks)
        # Nothing is left: the largest part that only its name marks holds the text after all.
        exempt |= {max(reader.skipped, key=reader.skipped.__getitem__)}


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page. Null and empty pages have an empty text."""
    kind = pages.schema["page_id"].dataType.simpleString()
    texts = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).transform(
        map_batches, _extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
