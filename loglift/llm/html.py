"""Main text of web pages as the maximum-scoring run of words and tags.

Words score positive and tags negative; one linear scan finds the contiguous part of the page with
the highest sum.  The scores are log-odds of lying inside the main text, learned from pages whose
authors marked it with an ``article`` or ``main`` element.  On such pages, words outside that element
score negative too, and nothing inside it does, so that marked main text is always taken whole.  Menus,
adverts and the like are left out before the scan, tags included, so that one in the middle of an
article does not cut it in two.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button",
         "select", "textarea", "iframe", "svg", "dialog", "menu"}
#: Those of them that may also wrap a whole page, main text included, as may any element with one of ``ASIDE_NAMES``.
WRAPPERS = {"form", "header"}
#: Words before an aside's name that tell of the layout around it ("has-sidebar"), or of a title ("post-header").
LAYOUT = (r"(?:has|have|no|non|not|with|without|hide|show|is|above|after|before|below|beside|under)[_-]"
          r"|(?:article|entry|post|story)[_-]+header")
#: Words that name a part or place of an element and leave its meaning as it is ("sidebar-left", "ad-300x250").
PART = (r"(?:area|bar|block|body|bottom|box|buttons?|column|container|content|desktop|footer|form|global|group|header|icons?"
        r"|inner|items?|left|links?|list|main|media|mobile|modal|outer|overlay|page|panel|posts?|articles?|stories|primary"
        r"|right|row|secondary|section|site|slot|text|thread|top|unit|widgets?|wrap|wrapper|\d[a-z\d]*)")


def _named(words: str) -> re.Pattern:
    """A class, id or role that means one of ``words`` itself; ids, which often spell out a heading, are told by ``#``."""
    return re.compile(rf"(?:^|\s)(?:#(?:{PART}[_-]+)*|(?:(?!{LAYOUT})[^\s#_-]+[_-]+)*(?!{LAYOUT}))(?:{words})"
                      rf"(?:[_-]+(?:{words}|{PART}))*(?:$|\s)", re.I)


#: Names that mark such an element.
ASIDE_NAMES = _named(
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav(?:bar|igation|links|list|menu)?"
    r"|newsletter|notice|popup|promo[a-z]*|related|share|sidebar|social|sponsor[a-z]*|subscribe")
MAIN = {"article", "main"}
#: Names that make even an ``article`` element an aside: each reader comment may be one.
COMMENT_NAMES = _named(r"comments?|reply|replies")
WORDS = {"word", "outside"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end a paragraph left open before them.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu",
          "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
#: Elements that end one of their own kind left open before them.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _n_words(events: list[tuple[str, str, int, bool]], marked: bool = False) -> int:
    return sum(len(text.split()) for kind, text, _, main in events if kind == "word" and (main or not marked))


class Page(HTMLParser):
    """A page as a sequence of tags and texts, each with what surrounds it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        #: (kind, text, block number, inside the marked main text); kind is a tag name, "word", or "outside"
        #: for words beside the marked main text.
        self.events: list[tuple[str, str, int, bool]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.block = self.aside = self.main = self.wrapper = 0
        #: Elements that are asides unless they hold the marked main text: the one around each, the page being 0.
        self.around = [0]
        self.within: list[int] = []
        self.holders: dict[str, set[int]] = {tag: set() for tag in MAIN}
        self.feed(html)
        self.close()
        self.events = self._without_asides()
        if _n_words(self.events, marked=True):
            self.events = [("outside" if kind == "word" and not main else kind, text, block, main)
                           for kind, text, block, main in self.events]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":  # a head that was never closed ends here
            while self.open:
                self._leave()
        self._end_unclosed(tag)
        if tag in VOID:
            self._mark(tag)
            return
        names = " ".join(("#" if k == "id" else "") + (v or "").strip() for k, v in attrs if k in ("class", "id", "role"))
        # The header of an article holds its title; other headers belong to the site.
        aside = tag in ASIDE and not (tag == "header" and self.main)
        wrapper = aside and tag in WRAPPERS
        if tag not in {"body", "html"} and not (aside and not wrapper):
            aside = bool(COMMENT_NAMES.search(names))
            wrapper = not aside and (wrapper or tag not in MAIN and bool(ASIDE_NAMES.search(names)))
        self.open.append((tag, aside, self.wrapper))
        self.aside += aside
        if wrapper:
            self.around.append(self.wrapper)
            self.wrapper = len(self.around) - 1
        self._mark(tag)
        self.main += tag in MAIN
        if tag in MAIN and not self.aside:
            holder = self.wrapper
            while holder and holder not in self.holders[tag]:
                self.holders[tag].add(holder)
                holder = self.around[holder]

    def handle_endtag(self, tag: str) -> None:
        if any(tag == name for name, *_ in self.open):
            while self.open[-1][0] != tag:
                self._leave()
            self._mark(tag)
            self._leave()
        else:
            self._mark(tag)

    def handle_data(self, data: str) -> None:
        self._add("word", data)

    def _add(self, kind: str, text: str) -> None:
        if not self.aside:
            self.events.append((kind, text, self.block, self.main > 0))
            self.within.append(self.wrapper)

    def _leave(self) -> None:
        tag, aside, self.wrapper = self.open.pop()
        self.aside -= aside
        self.main -= tag in MAIN

    def _end_unclosed(self, tag: str) -> None:
        ends = {"p"} if tag in BLOCKS else ITEMS.get(tag, set())
        between = INLINE if tag in BLOCKS else INLINE | {"p", "div"}
        for depth in range(len(self.open) - 1, -1, -1) if ends else ():
            name = self.open[depth][0]
            if name in ends:
                while len(self.open) > depth:
                    self._leave()
            if name not in between:
                break

    def _mark(self, tag: str) -> None:
        self.block += tag not in INLINE | {"br"}
        self._add(tag, " " if tag == "br" else "")

    def _without_asides(self) -> list[tuple[str, str, int, bool]]:
        """The events outside asides.  What holds a ``main`` element is none.  What holds an ``article`` is none either if
        no other main text is marked, unless the rest of the page is longer: then it is a list of teasers."""
        def outside(holders: set[int]) -> list[tuple[str, str, int, bool]]:
            shown = [True]
            for wrapper, around in enumerate(self.around[1:], 1):
                shown.append(wrapper in holders and shown[around])
            return [event for event, wrapper in zip(self.events, self.within) if shown[wrapper]]

        events = outside(self.holders["main"])
        if self.holders["article"] and not _n_words(events, marked=True):
            wider = outside(self.holders["main"] | self.holders["article"])
            if _n_words(wider, marked=True) >= _n_words(events):
                return wider
        return events


def learn_weights(pages: DataFrame, sample: int = 500) -> dict[str, float]:
    """Scores of words and tags from up to ``sample`` pages with marked main text (smallest ``page_id`` first)."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).orderBy("page_id").limit(sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for html in batch["html"]:
                for kind, text, _, main in Page(html).events:
                    seen[kind, main] += len(text.split()) if kind in WORDS else 1
            yield pd.DataFrame([(k, m, n) for (k, m), n in seen.items()], columns=["kind", "main", "n"])

    counts = {(r.kind, r.main): r.n for r in marked.select("html").mapInPandas(count, "kind string, main boolean, n long")
              .groupBy("kind", "main").agg(F.sum("n").alias("n")).collect()}
    odds = lambda kind: math.log((counts.get((kind, True), 0) + 1) / (counts.get((kind, False), 0) + 1))
    weights = {kind: max(-5.0, min(-0.1, odds(kind))) for kind, _ in counts}
    return weights | {"word": max(1.0, min(5.0, odds("word")))}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of one page: blocks joined by newlines, white space inside a block made one space.

    Main text that the page marks is there in full, in several elements too, and nothing from beside it.
    """
    events = Page(html or "").events
    best = total = 0.0
    start, region = 0, (0, 0)
    for at, (kind, text, _, main) in enumerate(events):
        score = weights.get(kind, -0.1) * (len(text.split()) if kind in WORDS else 1)
        total += max(score, 0.0) if main else score
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, region = total, (start, at + 1)
    blocks: dict[int, list[str]] = {}
    for at, (kind, text, block, main) in enumerate(events):
        if main or region[0] <= at < region[1] and kind != "outside":
            blocks.setdefault(block, []).append(text)
    return "\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` with its length ``n_chars`` for every row of ``pages``.

    NULL and empty pages, and pages without words, have an empty text.  ``weights`` defaults to what
    ``learn_weights`` finds in ``pages``.
    """
    weights = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, weights) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return (pages.select(F.col("page_id").cast("string"), "url", "html")
            .mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
