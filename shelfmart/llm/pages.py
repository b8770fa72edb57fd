"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A block is described by its own and its neighbours' word counts and link
densities, and by what the page itself says about the part that it stands in.
The tree is trained on the labelled example pages below.  On pages that mark no
parts, words and links alone decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Elements that are left out with all that is in them.  Those in _RAW hold no tags: without an end tag they reach to the end of the page.
_DROPPED = "script|style|noscript|template|svg|textarea|select|button|iframe|object|title"
_RAW = frozenset(("script", "style", "textarea"))
_END = {name: re.compile(rf"(?i)</{name}\s*>") for name in _DROPPED.split("|")}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class, id or role, of parts that are not the article.
_ASIDE = frozenset("nav header footer aside form menu dialog".split())
_ASIDE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
                          r"masthead|menu|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|"
                          r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
#: Names that only tell how a page is laid out, such as ``no-sidebar``.
_LAYOUT = re.compile(r"(?i)(?<![^\s])(?:no|has|with|without|hide|show)[_-]\S*")
_MAIN = frozenset(("article", "main"))
#: Elements that may hold a heading of their own without being the article.
_HEADED = frozenset("nav header footer aside dialog".split())
_REPEATED = frozenset("p li td th tr dt dd option".split())
_TOKEN = re.compile(rf"(?is)<!--.*?(?:-->|$)|<({_DROPPED})(?=[\s/>])[^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-z][^>]*(?:>|$)")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Of equally good questions the tree asks the first.
FEATURES = ("links", "links_before", "links_after", "words", "words_before", "words_after", "aside", "main")

_LONG = "After three days of rain the river left its bed near the old mill and reached the first houses, where people had carried all they owned upstairs."
_MIDDLE = "A decision is expected next week, when the last report on the ground is ready."

#: Example pages, made up to train the tree.  A block that starts with + belongs to the article, one with - does not.
EXAMPLES = (
    "<nav><ul><li><a>-Home</a><li><a>-World news</a></ul></nav><div class='ad'>-Buy two lamps and get one free this week only in our shop.</div>"
    f"<article><h1>+The river rose again</h1><p>+{_LONG}</p>"
    "<p>+Nobody was hurt.</p><p>+Yes.</p></article><footer>-All rights reserved, and a long line about who runs this site and where to write to.</footer>",
    "<header><a>-Start</a> <a>-Login</a></header><main><h2>+A short guide</h2><p>+Boil the water first and add the rice when it is hot.</p>"
    "<ul><li>+Rice</li><li>+Salt and pepper</li></ul><p>+See <a>the longer guide to cooking rice</a>.</p>"
    "<div class='comments'><p>-I tried this yesterday and it was really good, my whole family liked it a lot.</p><p>-Thanks!</p></div></main>"
    "<aside><p>-Read more about our kitchen courses, which start every month in all large cities.</p></aside>",
    "<div id='cookie-notice'>-We use cookies to make this page better for you and for everyone who reads it.</div>"
    "<article><p>+One word.</p><p>+<a>Source</a></p><aside>-Also popular today</aside><p>+The end came quickly for the small shop at the corner of the market.</p></article>",
    "<nav><a>-Home</a></nav><article><p>+Short.</p><p>+<a>The full report on the mill</a></p><p>+Read on here:</p><p>+<a>Part two</a></p><p>+Thanks to all.</p></article>"
    "<footer><a>-Terms of use</a></footer>",
)

#: Parts of pages that mark none.  Menus, link lists and lines between them stand out by their links and their neighbours.
_BEFORE = ("", "<div>-<a>Home</a> <a>Shop</a></div>", "<ul><li>-<a>Home</a><li>-<a>Sport</a><li>-<a>World news today</a></ul>",
           "<div>-<a>Login</a></div><div>-Menu</div><div>-<a>News today</a> <a>Weather</a> <a>All sport</a></div>")
_TEXT = (f"<p>+{_LONG}</p>", f"<h1>+A new bridge</h1><p>+{_LONG}</p><p>+{_MIDDLE}</p>", f"<p>+{_MIDDLE}</p><p>+Nobody was hurt.</p><p>+{_LONG}</p>",
         f"<h2>+Rain</h2><p>+{_LONG} <a>Read the report</a>.</p><p>+It stopped.</p>",
         f"<p>+{_LONG}</p><p>+Yes.</p><p>+<a>The first report</a> says so: {_MIDDLE}</p>")
_AFTER = ("", "<div>-<a>Terms</a> <a>Privacy</a></div>", "<ul><li>-<a>Ten ways to save water in your garden</a><li>-<a>More</a></ul>",
          "<div>-<a>By mail</a> <a>By post</a></div><div>-Follow us</div><div>-<a>Here on our page</a> <a>There</a></div>")


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text blocks of a page: text, words, linked words, whether in an aside part, whether in the main part."""
    found: list[tuple[str, int, int, bool, bool]] = []
    parts: list[list] = []  # open elements: name, whether aside, whether main, whether the article may lie inside
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    unclosed: set[str] = set()  # dropped elements without a further end tag

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), [p for p in parts if p[1]], any(p[2] for p in parts)))
        pieces.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    while token := _TOKEN.search(page, at):
        read(page[at:token.start()])
        at = token.end()
        if token[1]:
            name = token[1].lower()
            if name == "svg" and token[0].endswith("/>") or name in unclosed:
                continue
            if end := _END[name].search(page, at):
                at = end.end()
            elif name in _RAW:
                at = len(page)
            else:
                unclosed.add(name)
            continue
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not token[2]
        if name in _INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        close()
        if token[2]:
            if any(p[0] == name for p in parts):
                while parts.pop()[0] != name:
                    pass
            continue
        named = any(_ASIDE_NAMES.search(_LAYOUT.sub("", "".join(m))) for m in _NAMES.findall(token[4])) if "=" in token[4] else False
        main = name in _MAIN and not named
        if main or name == "h1":
            for part in parts:  # a wrapper around the article is no part beside it, whatever its name
                part[3] = part[3] or main or part[0] not in _HEADED
        if name not in _VOID and (name not in _REPEATED or named):
            parts.append([name, named and name not in ("html", "head", "body", "main") or name in _ASIDE, main, False])
    read(page[at:])
    close()
    return [(*block[:3], any(not part[3] for part in block[3]), block[4]) for block in found]


def features(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    own = np.array([(b[2] / b[1], b[1]) for b in found], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    near = np.stack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:]], 2)
    return np.hstack([near[:, 0], near[:, 1], np.array([b[3:] for b in found], float).reshape(-1, 2)])


def grow(rows: np.ndarray, keep: np.ndarray, depth: int = 6):
    """A decision tree: the share of kept rows, or (feature, threshold, tree up to it, tree above)."""
    if depth == 0 or keep.all() or not keep.any():
        return float(keep.mean())
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(part.sum() * keep[part].mean() * (1 - keep[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(cut), low)
    if best is None:
        return float(keep.mean())
    _, feature, cut, low = best
    return feature, cut, grow(rows[low], keep[low], depth - 1), grow(rows[~low], keep[~low], depth - 1)


@cache
def trained_tree():
    """The tree for the labelled examples."""
    rows, keep = [], []
    for page in (*EXAMPLES, *map("".join, product(_BEFORE, _TEXT, _AFTER))):
        found = blocks(page)
        rows.append(features(found))
        keep += [b[0][0] == "+" for b in found]
    return grow(np.vstack(rows), np.array(keep))


def kept(tree, rows: np.ndarray) -> np.ndarray:
    """Whether the tree keeps each row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree >= 0.5)
    feature, cut, low, high = tree
    return np.where(rows[:, feature] <= cut, kept(low, rows), kept(high, rows))


def main_text(page: str | None) -> str:
    """The article of one page: kept blocks in page order with an empty line between."""
    found = blocks(page or "")
    return "\n\n".join(b[0] for b, k in zip(found, kept(trained_tree(), features(found)), strict=True) if k) if found else ""


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Replace the ``page`` column by ``text``, the page's main text, and ``n_chars``, its length.

    Null, empty and text-free pages have an empty text.
    """
    def extract(html_pages: pd.Series) -> pd.Series:
        return html_pages.map(main_text)

    text = F.pandas_udf(extract, "string")
    return pages.withColumn("text", text(F.coalesce(page, F.lit("")))).withColumn("n_chars", F.length("text").cast("long")).drop(page)
