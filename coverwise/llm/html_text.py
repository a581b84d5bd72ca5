"""Main text of web pages by two-pass block rules.

The markup is cut into blocks.  The first pass decides the clear cases: blocks
in page furniture (menus, footers, adverts, forms, reader comments and the like)
and blocks of links are dropped, and long blocks with many stop words are
kept.  In the second pass every undecided block takes the label of the nearest
decided blocks before and after it; a long one needs text on one side only.
Where all long blocks together have few stop words, the page is in a language
whose words are not known, and long blocks are kept for their length.  An ``article`` or ``main`` element is
itself evidence: its borders count as decided neighbours, kept on the inside
and dropped on the outside.  Inside it a block may well be one link, such as a
headline or a source; only a row of short links, as in a menu, is dropped.

Pages are read in one forward pass, in time that grows with their length also
where tags, quotes and elements are never closed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from coverwise.llm.runtime import start
from coverwise.llm.stop_words import STOP_WORDS

# Elements whose content is never text of the page.
UNSEEN = frozenset("script style template noscript iframe object svg math canvas audio video textarea title head".split())
# Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside form button select dialog menu fieldset".split())
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset("""
ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs captcha comment comments complementary consent
contentinfo cookie cookies copyright disqus disclaimer footer form gdpr login masthead menu menubar modal nav navbar navigation newsletter
notice notices notification pager pagination popup privacy promo promoted promotion recommended related search share sharing sidebar signup
social sponsor sponsored subscribe teaser toolbar widget
""".split())
# Words that turn such a mark around, as in "has-sidebar" or "ad-free".
NOT_FURNITURE = frozenset("has no not with without free enabled layout".split())
# Words that name a place or a box, and say nothing of what it holds.
PLACES = frozenset("""
area article articles bar block body bottom box button col column content desktop entry fixed global group header heading inner item items left
link links list main mobile module outer page panel post posts primary region right row secondary section site small sticky text thread title
top unit wide wrap wrapper container
""".split())
# Of these, the ones that may be around all of a page; an article inside such a box is no furniture.
AROUND_ALL = frozenset("page content wrap wrapper container main site".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
# Whole ids of page furniture inside an article.  Other ids there are often made from headings.
FURNITURE_IDS = frozenset(["comments", "disqus_thread", "respond"])
BODY = frozenset(["article", "main"])
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong
sub sup time tt u var wbr
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key closes an open element of the values; any block closes a paragraph.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}

LONG = 70  # UTF-8 bytes from which a block can be decided by its words; ideographs say more each, and have more bytes
STOP_SHARE = 0.3  # of the words, in running text
LINK_SHARE = 0.5  # of the characters, in lists of links
LINK_RUN = 4  # blocks of links in a row that make a menu inside an article, if they are short and under no heading of their own
LINK_LENGTH = 24  # characters of a short link

_TAG_NAME = re.compile(r"</?([A-Za-z][^\s/>]*)")
_TO_QUOTE = re.compile(r"""[^>"']*+""")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")


def main_text(page: str | None) -> str:
    """The kept blocks in page order, one a line; white space inside a block is one space.  Empty for null."""
    blocks = _blocks(page or "")
    words = [_count_words(*block) for block in blocks]
    long = [w for w in words if w]
    known = sum(stop for stop, _ in long) >= STOP_SHARE * sum(n for _, n in long)
    lists = _link_lists(blocks)
    labels = [_first_pass(*block, counts, known, listed) for block, counts, listed in zip(blocks, words, lists)]
    return "\n".join(text for (text, *_), keep in zip(blocks, _second_pass(blocks, labels, words)) if keep)


def _link_lists(blocks: list[tuple]) -> list[bool]:
    """Whether each block belongs to a list of links; inside an article, to a menu.

    References have a heading of their own, or longer links.
    """
    found: list[bool] = []
    under = False
    for (_, body, heading, links), run in groupby(blocks, lambda b: (*b[2:], b[1] > LINK_SHARE * len(b[0]))):
        texts = [b[0] for b in run]
        menu = len(texts) >= LINK_RUN and sum(map(len, texts)) <= LINK_LENGTH * len(texts) and not heading and not under
        found += [links and (not body or menu)] * len(texts)
        under = heading > 1
    return found


def _count_words(text: str, linked: int, furniture: bool, body: int, heading: int) -> tuple[int, int] | None:
    """Stop words and all words of a long block that may be text; None for other blocks."""
    if furniture or linked > LINK_SHARE * len(text) or len(text) < LONG and len(text.encode(errors="replace")) < LONG:
        return None
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _first_pass(text: str, linked: int, furniture: bool, body: int, heading: int, words: tuple[int, int] | None, known: bool,
                listed: bool) -> bool | None:
    """Keep (True), drop (False), or undecided (None)."""
    if furniture or listed:
        return False
    return True if words and (not known or words[0] >= STOP_SHARE * words[1]) else None


def _second_pass(blocks: list[tuple], labels: list[bool | None], words: list[tuple[int, int] | None]) -> list[bool]:
    """Nearest decided neighbours; where they differ, the nearer one decides, and a tie keeps the block.

    A long block is kept if either neighbour is, not counting page furniture.
    """
    before = _nearest(blocks, labels)
    after = _nearest(blocks[::-1], labels[::-1])[::-1]
    found = []
    for label, long, (keep_a, far_a, text_a), (keep_b, far_b, text_b) in zip(labels, words, before, after):
        if label is not None:
            found.append(label)
        elif long:
            found.append(text_a or text_b)
        elif keep_a == keep_b or far_a < far_b:
            found.append(keep_a)
        else:
            found.append(keep_b if far_b < far_a else True)
    return found


def _nearest(blocks: list[tuple], labels: list[bool | None]) -> list[tuple[bool, int, bool]]:
    """Label of, and steps to, the last decided block or border before each block; and the last label outside furniture."""
    found, keep, far, text, inside = [], False, 0, False, 0
    for (_, _, furniture, body, _), label in zip(blocks, labels):
        if body != inside and not furniture:
            keep, far, text, inside = bool(body), 0, bool(body), body
        far += 1
        found.append((keep, far, text))
        # inside an article, furniture says nothing about the text around it
        if label is not None and not (body and not label):
            keep, far, text = label, 0, text if furniture else label
    return found


def _tags(page: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, name, attributes) of each tag in order; names of end tags begin with a slash, others' are empty.

    The reader sends back where to go on.  A tag that never ends is the last
    one.  Once a quote runs to the end of the page, quotes say no more.
    """
    at, quoted = 0, True
    while (start := page.find("<", at)) >= 0:
        tag = _TAG_NAME.match(page, start)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2) + 3
            end = end if end > 2 else len(page)
        elif tag:
            end = tag.end()
            while quoted:
                end = _TO_QUOTE.match(page, end).end()
                if page[end:end + 1] == ">":
                    break
                end = page.find(page[end], end + 1) + 1 if end < len(page) else 0
                quoted = end > 0
            end = (end if quoted else page.find(">", tag.end())) + 1
        elif page[start + 1:start + 2] in ("!", "?"):
            end = page.find(">", start) + 1
        else:
            at = start + 1
            continue
        if not end:
            yield start, len(page), "", ""
            return
        name = page[start + 1:tag.end()].lower() if tag else ""
        at = (yield start, end, name, page[tag.end():end - 1] if tag else "") or end


def _blocks(page: str) -> list[tuple[str, int, bool, int, int]]:
    """(text, characters in links, in furniture, number of the article around it or 0, level of the heading or 0) of each block."""
    found: list[tuple[str, int, bool, int, int]] = []
    open_tags: list[tuple[str, int, int]] = []  # name, furniture, article
    names_open: Counter[str] = Counter()
    never_closed: set[str] = set()
    parts: list[str] = []
    linked = links = articles = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            name, furniture, body = open_tags[-1] if open_tags else ("", 0, 0)
            found.append((text, linked, furniture > 0, body, int(name[1]) if name in HEADINGS else 0))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        linked += len(text) if links else 0

    def leave() -> str:
        name = open_tags.pop()[0]
        names_open[name] -= 1
        return name

    tags = _tags(page)
    tag = next(tags, None)
    while tag:
        start, end, name, attributes = tag
        add(page[at:start])
        at = end
        ends, name = name.startswith("/"), name.removeprefix("/")
        _, around, body = open_tags[-1] if open_tags else ("", 0, 0)
        marked = 0 if ends or name in ("", "html", "body") else _furniture(attributes, body > 0 or name in BODY)
        if name in INLINE:
            if name == "a":
                links = 0 if ends else 1
            elif name == "br":
                parts.append(" ")
        if ends:
            if names_open[name]:
                close()
                while leave() != name:
                    pass
        elif name and (name not in INLINE or marked and name not in VOID):
            close()
            links = links if name in INLINE else 0
            if name in UNSEEN:
                last = None if name in never_closed else re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
                if last:
                    at = last.end()
                elif name == "head":
                    never_closed.add(name)
                else:
                    at = len(page)
            elif name not in VOID:
                while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in CLOSES.get(name, ())):
                    leave()
                _, around, body = open_tags[-1] if open_tags else ("", 0, 0)
                if name in BODY:
                    around = around if around > 1 else 0
                    if not body:
                        articles += 1
                        body = articles
                own = 2 if name in FURNITURE or name == "header" and not body else marked
                open_tags.append((name, max(around, own), body))
                names_open[name] += 1
        try:
            tag = tags.send(at)
        except StopIteration:
            tag = None
    add(page[at:])
    close()
    return found


def _furniture(attributes: str, in_article: bool) -> int:
    """2 if class, id or role mark page furniture, 1 if they may also be those of a box around the page, else 0.

    Inside an article only roles and whole names count: "page-footer" is one,
    "advertising-revenue" is not.
    """
    most = 0
    for key, *value in _NAMES.findall(attributes):
        value, key = "".join(value), key.lower()
        if key == "role":
            most = max(most, 2 * (value.strip().lower() in FURNITURE_ROLES))
            continue
        if key == "id" and in_article:
            most = max(most, 2 * (value in FURNITURE_IDS))
            continue
        for name in value.split():
            words = {w.lower() for w in _NAME_PARTS.findall(name)}
            if not words & FURNITURE_NAMES or words & NOT_FURNITURE:
                continue
            whole = words <= FURNITURE_NAMES | PLACES
            if whole or not in_article:
                most = max(most, 1 if words & AROUND_ALL else 2)
    return most


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row; null and empty pages have an empty text.

    Repeated rows are read each.  Other columns are ignored.
    """
    start(pages.sparkSession)
    rows = pages.selectExpr(f"`{id_col}` as page_id", f"`{url_col}` as url", f"`{html_col}` as html")
    kinds = dict(rows.dtypes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(read, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
