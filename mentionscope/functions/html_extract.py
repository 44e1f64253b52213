"""Extracting the fields the jobs need from one HTML page in a single parse.

This runs inside Spark tasks (see ``mentionscope.operators.pages``); it is a
small helper on top of Python's ``html.parser``, which builds no tree.  A
stack of open elements stands in for one, with the implicit closing rules that
matter for real pages: void elements never open, a new block closes an open
``p``, a new ``li`` closes the open one, and an end tag closes everything
opened after its start tag.  Text inside ``script`` and ``style`` is not text
and tags inside them are not tags.  Entities are decoded; texts have runs of
whitespace collapsed to one space and are trimmed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split())
# Elements a paragraph search does not look beyond.
P_SCOPE = frozenset("button table td th caption html template object".split())

LINK_TYPE = pa.struct([("text", pa.string()), ("href", pa.string()),
                       ("in_aside", pa.bool_()), ("in_highlight", pa.bool_())])
POST_TYPE = pa.struct([("link", pa.string()), ("date_text", pa.string()),
                       ("title", pa.string()), ("author", pa.string())])
ENTRY_TYPE = pa.struct([("text", pa.string()), ("href", pa.string())])
PAGE_TYPE = pa.struct([
    ("links", pa.list_(LINK_TYPE)),
    ("last_text", pa.string()),
    ("posts", pa.list_(POST_TYPE)),
    ("has_entry", pa.bool_()),
    ("entry_body", pa.string()),
    ("entry_link", pa.string()),
    ("header_entries", pa.list_(ENTRY_TYPE)),
    ("list_entries", pa.list_(ENTRY_TYPE)),
])


def squash(text: str | None) -> str | None:
    return None if text is None else " ".join(text.split())


class TolerantParser(HTMLParser):
    """Python's parser stops at declarations it does not know, such as ``<![foo[``.  Browsers take them for comments."""

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


class _Text:
    """The text of an element: a range of the page's pieces, open until the element is closed."""

    __slots__ = ("start", "end")

    def __init__(self, start: int):
        self.start = start
        self.end: int | None = None


class _Frame:
    __slots__ = ("tag", "marks", "texts", "children", "is_highlight")

    def __init__(self, tag: str, marks: list[str], is_highlight: bool):
        self.tag = tag
        self.marks = marks
        self.texts: list[_Text] = []
        self.children = 0
        self.is_highlight = is_highlight


class PageExtractor(TolerantParser):
    """One pass over a page.  ``open`` holds, for every tag and mark, where on the stack its open elements
    are, so that no question about ancestors walks down the stack."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Frame] = [_Frame("#root", [], False)]
        self.open: defaultdict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.links: list[dict] = []
        self.last: _Text | None = None
        self.posts: list[dict] = []
        self.open_posts: list[dict] = []
        self.has_entry = False
        self.entry: _Text | None = None
        self.entry_depth: int | None = None
        self.entry_link: str | None = None
        self.header_entries: list[dict] = []
        self.list_entries: list[dict] = []
        self.open_entries: list[dict] = []
        # Set when the element with id "highlight" closes: its parent frame and
        # that parent's child count, so the next sibling element is recognised.
        self.after_highlight: tuple[_Frame, int] | None = None
        self.highlight_depth: int | None = None

    # -- stack helpers -------------------------------------------------
    def _innermost(self, mark: str) -> int:
        """Stack position of the innermost open element with this tag or mark; 0 if there is none."""
        places = self.open[mark]
        return places[-1] if places else 0

    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            frame = self.stack.pop()
            for mark in frame.marks:
                self.open[mark].pop()
            for text in frame.texts:
                text.end = text.end if text.end is not None else len(self.pieces)
            depth = len(self.stack)
            if "post" in frame.marks:
                self.open_posts.pop()
            if frame.is_highlight:
                self.after_highlight = (self.stack[-1], self.stack[-1].children)
            if self.highlight_depth is not None and depth <= self.highlight_depth:
                self.highlight_depth = None
            if self.entry_depth is not None and depth <= self.entry_depth:
                self.entry_depth = None

    def _close_before(self, tag: str) -> None:
        """Close what the start of ``tag`` implicitly ends."""
        paragraph = self._innermost("p")
        if tag in CLOSES_P and paragraph > self._innermost("#scope"):
            self._pop_through(paragraph)
        item = self._innermost("li")
        if tag == "li" and item > max(self._innermost("ul"), self._innermost("ol")):
            self._pop_through(item)
        link = self._innermost("a")
        if tag == "a" and link:
            # Links do not nest: a new one ends the open one, with the inline elements in it.
            for text in self.stack[link].texts:
                text.end = text.end if text.end is not None else len(self.pieces)
            if link > self._innermost("#block"):
                self._pop_through(link)

    def _in_raw_text(self) -> bool:
        return self.stack[-1].tag in RAW_TEXT

    def _capture(self, frame: _Frame) -> _Text:
        text = _Text(len(self.pieces))
        frame.texts.append(text)
        return text

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self._in_raw_text():
            return
        attrs = dict(attrs)
        self._close_before(tag)
        parent = self.stack[-1]
        parent.children += 1
        is_highlight_list = False
        if self.after_highlight is not None:
            highlight_parent, count = self.after_highlight
            if highlight_parent is parent:
                is_highlight_list = tag == "ul" and parent.children == count + 1
                self.after_highlight = None
        if tag in VOID:
            return
        classes = frozenset((attrs.get("class") or "").split())
        marks = [tag] + [c for c in ("post", "meta") if c in classes and c != tag]
        if tag in P_SCOPE:
            marks.append("#scope")
        if tag in P_SCOPE or tag in CLOSES_P:
            marks.append("#block")
        if tag == "header" and "archive-article-header" in classes:
            marks.append("#issue")
        frame = _Frame(tag, marks, attrs.get("id") == "highlight")
        depth = len(self.stack)
        self._start_fields(frame, tag, classes, attrs, depth)
        self.stack.append(frame)
        for mark in marks:
            self.open[mark].append(depth)
        if is_highlight_list and self.highlight_depth is None:
            self.highlight_depth = depth

    def _start_fields(self, frame, tag, classes, attrs, depth):
        """Fields that begin with this element; ``open`` still holds its ancestors only."""
        if "last" in classes and self.last is None:
            self.last = self._capture(frame)
        if "entry" in classes:
            self.has_entry |= tag == "div"
            if self.entry is None:
                self.entry = self._capture(frame)
                self.entry_depth = depth
        if "post" in frame.marks:
            post = {"_depth": depth, "link": None}
            self.open_posts.append(post)
            self.posts.append(post)
        if self.open_posts:
            post = self.open_posts[-1]
            if "more-link" in classes and "_more" not in post:
                post["_more"] = True
                post["link"] = attrs.get("href")
            if tag == "a" and "title" not in post and self._innermost("h2") > post["_depth"]:
                post["title"] = self._capture(frame)
            if self._innermost("meta") > post["_depth"]:
                if "date" in classes and "date_text" not in post:
                    post["date_text"] = self._capture(frame)
                if tag == "a" and "author" not in post:
                    post["author"] = self._capture(frame)
        if tag == "p" and self.open["li"]:
            entry = {"text": self._capture(frame), "href": None}
            self.list_entries.append(entry)
            self.open_entries.append(entry)
        if tag == "a":
            self._start_link(frame, attrs.get("href"))

    def _start_link(self, frame, href):
        link = {"text": self._capture(frame), "href": href, "in_aside": bool(self.open["aside"]),
                "in_highlight": self.highlight_depth is not None}
        self.links.append(link)
        if self.entry_depth is not None and self.entry_link is None and self._innermost("strong") > self.entry_depth:
            self.entry_link = href or ""
        if self.open["#issue"]:
            self.header_entries.append(link)
        while self.open_entries and self.open_entries[-1]["text"].end is not None:
            self.open_entries.pop()
        if self.open_entries and self.open_entries[-1]["href"] is None:
            self.open_entries[-1]["href"] = href

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._pop_through(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if self._in_raw_text() and tag != self.stack[-1].tag:
            return
        place = self._innermost(tag)
        if place:
            self._pop_through(place)

    def handle_data(self, data):
        if not self._in_raw_text():
            self.pieces.append(data)

    # -- result ---------------------------------------------------------
    def _text_of(self, text: _Text | None) -> str | None:
        return None if text is None else squash("".join(self.pieces[text.start:text.end]))

    def result(self) -> dict:
        texts = lambda rows, *names: [{n: self._text_of(v) if isinstance(v := row.get(n), _Text) else v for n in names}
                                      for row in rows]
        return {
            "links": texts(self.links, "text", "href", "in_aside", "in_highlight"),
            "last_text": self._text_of(self.last),
            "posts": texts(self.posts, "link", "date_text", "title", "author"),
            "has_entry": self.has_entry,
            "entry_body": self._text_of(self.entry),
            "entry_link": self.entry_link or None,
            "header_entries": texts(self.header_entries, "text", "href"),
            "list_entries": texts(self.list_entries, "text", "href"),
        }


def extract_page(html: str | None) -> dict | None:
    """All fields of one page; markup errors end the parse but never raise."""
    if html is None:
        return None
    parser = PageExtractor()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    try:
        parser._pop_through(1)
    except Exception:
        pass
    return parser.result()


def extract_batches(batches, url_col: str = "url", html_col: str = "html"):
    """``mapInArrow`` body: (url, html) batches in, (url, page) batches out."""
    for batch in batches:
        urls = batch.column(url_col).to_pylist()
        pages = [extract_page(h) for h in batch.column(html_col).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(urls, type=pa.string()), pa.array(pages, type=PAGE_TYPE)],
            names=[url_col, "page"])


# Tasks run this module's code in Python workers.  Shipping it by value with the
# task means the workers need pyarrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
