"""Main text of web pages: the maximum-scoring run of page tokens.

A page is read as a sequence of words and tags.  Words score positive and tags negative; the contiguous run
with the largest sum, found in one scan, is the article.  What an element's tags cost is learned from pages that
mark their article with an ``article`` element: tags that never occur within an article cost more than a
typical article's words are worth, so no run enters or leaves such an element, while a paragraph's tags cost
next to nothing.  An element that lies in the run with both its tags, such as a quote between two paragraphs,
never costs more than plain tags do.  A run within an ``article`` element is widened to all of it.

Elements that hold no article text wherever they stand (menus, forms, scripts, adverts, reader comments and
so on, by element name or, for containers, by a whole name in their class, id and role) score nothing and are left out with
their tags, unless they enclose the page's longest ``article`` or ``main`` element.

Defined results: a null or empty page has an empty text; an unclosed element leaves out nothing but its tag;
repeated rows are extracted alike; without labelled pages every tag costs ``PLAIN_COST``.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package

# Labelled pages that tag costs are learned from, at most.
LABELLED_PAGES = 5_000
PLAIN_COST = 0.1

# Elements whose content is never article text.
LEFT_OUT = frozenset("head title nav header footer aside form menu dialog script style noscript template iframe object svg "
                     "button select textarea".split())
# Names in class, id or role that mark such content in any element.
LEFT_OUT_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb "
                           "breadcrumbs sidebar complementary footer header masthead cookie cookies consent notice notices alert "
                           "popup modal newsletter subscribe signup share sharing social related recommended comment comments "
                           "replies disqus search contentinfo".split())
# Elements of running text, which such a name doesn't leave out: an article's heading may have the class "header".
RUNNING_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd td th caption figcaption".split())
# Elements within a line of text; all others separate blocks.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time "
                   "tt u var wbr".split())
NOT_BY_NAME = RUNNING_TEXT | INLINE | {"html", "body", "article", "main"}
WITHOUT_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TOKENS = re.compile(r"""
    <!--.*?(?:-->|\Z)                                                # comment
  | <(script|style|template|noscript|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)   # element with raw content
  | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>              # tag
  | <[!?/][^>]*>                                                     # declaration
  | [^<]+ | <                                                        # text
""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

# A token: tag name with "/" in front for an end tag and "" for text, the text, whether it is left out, and for an
# end tag the place of its start tag, else -1.
Token = tuple[str, str, bool, int]


def page_tokens(page: str) -> list[Token]:
    """Tags and texts of a page in order."""
    found: list[Token] = []
    open_at: dict[str, list[int]] = defaultdict(list)
    for m in TOKENS.finditer(page):
        name = m[3].lower() if m[3] else ""
        if name and m[2]:
            found.append(("/" + name, "", False, open_at[name].pop() if open_at[name] else -1))
        elif name:
            if name not in WITHOUT_END:
                open_at[name].append(len(found))
            names = " ".join(value.strip("\"'") for value in NAMES.findall(m[4])).lower().split() if m[4] else ()
            named = not LEFT_OUT_NAMES.isdisjoint(names) and name not in NOT_BY_NAME
            found.append((name, "", name in LEFT_OUT or named, -1))
        elif page[m.start()] != "<" or m.end() == m.start() + 1:
            found.append(("", m[0], False, -1))
    elements = [(start, end) for end, (*_, start) in enumerate(found) if start >= 0]
    chars = np.cumsum([len(text) for _, text, *_ in found])
    longest = [max(own, key=lambda e: chars[e[1]] - chars[e[0]]) for kind in ("article", "main")
               if (own := [e for e in elements if found[e[0]][0] == kind])]
    depth = np.zeros(len(found) + 1, dtype=np.int64)
    for start, end in elements:
        if found[start][2] and not any(start < first and last < end for first, last in longest):
            depth[start] += 1
            depth[end + 1] -= 1
    return [(name, text, out, start) for (name, text, _, start), out in zip(found, (np.cumsum(depth[:-1]) > 0).tolist())]


def content_run(tokens: list[Token], costs: dict[str, float]) -> tuple[int, int]:
    """Start and end of the run with the largest score; the first of equals, (0, 0) if no word counts."""
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    before: list[tuple[float, int]] = []
    for i, (name, text, out, opened) in enumerate(tokens):
        before.append((total, start))
        if not out:
            total += len(text.split()) if not name else -costs.get(name.lstrip("/"), PLAIN_COST)
            if opened >= 0 and before[opened][0] - 2 * PLAIN_COST > total:
                total, start = before[opened][0] - 2 * PLAIN_COST, before[opened][1]
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_run = total, (start, i + 1)
    return best_run


def whole_article(tokens: list[Token], run: tuple[int, int]) -> tuple[int, int]:
    """The outermost ``article`` element around a run, or the run itself."""
    around = [(opened, end + 1) for end, (name, _, out, opened) in enumerate(tokens)
              if name == "/article" and not out and 0 <= opened <= run[0] and run[1] <= end + 1]
    return min(around, default=run)


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best run: references decoded, white space collapsed, blocks joined by a space."""
    tokens = page_tokens(page or "")
    start, end = whole_article(tokens, content_run(tokens, costs))
    parts = [("" if name.lstrip("/") in INLINE else " ") if name else html.unescape(text)
             for name, text, out, _ in tokens[start:end] if not out]
    return " ".join("".join(parts).split())


def learn_tag_costs(pages: DataFrame, max_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Costs of elements' tags from at most ``max_pages`` pages with a closed ``article`` element.

    Start and end tag cost the same: the share of their uses outside articles, times twice the length of the
    longest article seen.
    """
    ship_package()
    marked = pages.where(F.col("html").contains("<article") & F.col("html").contains("</article>"))
    chosen = marked.select("page_id").where("page_id IS NOT NULL").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside, longest = Counter(), Counter(), 0
        for page in (p for frame in frames for p in frame["html"]):
            tokens = [t for t in page_tokens(page) if not t[2]]
            names = [t[0] for t in tokens]
            if "article" not in names or "/article" not in names:
                continue
            start, end = names.index("article") + 1, len(names) - 1 - names[::-1].index("/article")
            inside.update(name.lstrip("/") for name in names[start:end] if name)
            outside.update(name.lstrip("/") for name in names[:start] + names[end:] if name)
            longest = max(longest, sum(len(text.split()) for _, text, *_ in tokens[start:end]))
        rows = [(name, inside[name], outside[name], longest) for name in inside | outside]
        yield pd.DataFrame(rows, columns=["tag", "inside", "outside", "longest"])

    rows = (marked.join(F.broadcast(chosen), "page_id").select("html").mapInPandas(count, "tag string, inside long, outside long, longest long")
            .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"), F.max("longest").alias("longest")).collect())
    worth = 2.0 * max((r.longest for r in rows), default=0)
    return {r.tag: PLAIN_COST + worth * r.outside / (r.inside + r.outside) for r in rows if r.outside > 0.5 * r.inside}


def extracted_text(page: Column, costs: dict[str, float]) -> Column:
    """The main text of each page."""
    ship_package()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, costs) for page in pages], dtype=object)

    return extract(page)
