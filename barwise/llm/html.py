"""Main text of web pages by tag-path ratios.

A page becomes blocks of text, each under its path of tags from the root. Blocks in elements
that say what they are (menus, forms, adverts, comments and so on) go first. Words in a class or
id count for that only where they do not hide an article or most of the high-scoring text, as
the names of layout wrappers do, nor name a topic, as in "social-policy", over text that scores high.
For each remaining path, text length and punctuation per block are summed, smoothed along the page
and fused into one score. The content is everything else in the smallest element that holds all text
of the high-scoring paths, or in the article or main element around it. Without such an element the
content grows outwards until it meets a list of links. The page's title joins it unless a menu would
come along. Short paragraphs and headings of an article so stay with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barwise.llm.words import append_column, fresh_name

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot
thead tr ul caption""".split())
#: Elements that can hold a whole article; "" is the page.
CONTAINERS = frozenset(["", "html", "body", "main", "article", "section", "div", "center", "td"])
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
EXCLUDED = frozenset("""head nav footer aside form menu dialog button select datalist noscript template iframe object svg canvas
audio video map search""".split())
#: Words in a class or id that mark an element as no part of the article.
EXCLUDED_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie
cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Excluded words for what readers write, which can be longer than the article itself.
DISCUSSION = frozenset(["comment", "comments", "disqus"])
#: Words that turn a name such as "with-sidebar" or "comments-closed" into a remark on the layout.
REMARKS_BEFORE = frozenset("with without no has have hide show".split())
REMARKS_AFTER = frozenset("open closed enabled disabled".split())
#: Words that go with an excluded one to name a part of the page; any other word beside it may name a topic.
PART_WORDS = frozenset("""area articles bar block bottom box buttons card center column container content fixed footer global group
header icons inner item items left links list main module outer overlay page panel posts primary right row secondary section site
stories text title top unit wrap wrapper zone""".split())
EXCLUDED_ROLES = frozenset("navigation banner contentinfo complementary dialog alertdialog alert search menu menubar toolbar form".split())
#: An opening tag on the left ends the innermost open element on the right, if that is in no newer element of the third kind.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"""
                 r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[/!?a-z][^>]*+(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""(?:"[^"]*+"?|'[^']*+'?)|([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'>]++)))?+""")
PUNCTUATION = re.compile(r"[.,;:!?،。、，]")
THRESHOLD = 0.3
#: Share of the high-scoring text that an element named by a class or id must hold to be a layout wrapper.
MOST, NEARLY_ALL = 0.5, 0.9
NONE: frozenset[str] = frozenset()


def _marks(value: str) -> tuple[frozenset[str], bool]:
    """The excluded words in a class or id that say what the element is, and whether one of them surely does."""
    found, sure = set(), False
    for token in value.split():
        words = [w for w in re.split(r"[^a-z0-9]+", token) if w]
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word in EXCLUDED_WORDS and before not in REMARKS_BEFORE and after not in REMARKS_AFTER:
                found.add(word)
                sure |= word in DISCUSSION or all(w in EXCLUDED_WORDS or w in PART_WORDS or w.isdigit() for w in words)
    return frozenset(found), sure


def _label(name: str, rest: str, in_article: bool) -> tuple[str, bool, frozenset[str], bool]:
    """Name of an element in paths, whether its text is left out, and excluded words in its class and id, which may be sure."""
    if name in EXCLUDED or (name == "header" and not in_article):
        return name, True, NONE, False
    if not rest.strip(" /"):
        return name, False, NONE, False
    label, out, marks, sure = name, False, NONE, False
    for key, *values in ATTRIBUTE.findall(rest):
        key, value = key.lower(), next((v for v in values if v), "").lower()
        if key in ("class", "id"):
            label += f".{value}"
            found, certain = _marks(value)
            marks, sure = marks | found, sure or certain
        elif key == "role":
            out |= value in EXCLUDED_ROLES
        elif key == "style":
            out |= "display:none" in value.replace(" ", "")
        elif key in ("hidden", "aria-hidden"):
            out |= key == "hidden" or value == "true"
    return label, out, marks, sure


class _Page:
    """Open elements and finished blocks while a page is read once from start to end.

    Text in the elements ``left_out`` is skipped. Without them, elements with excluded words in a class or
    id are noted in ``marks``, those that may name a topic in ``topics`` too, and their text makes blocks of its own.
    """

    def __init__(self, left_out: set[int] | None = None) -> None:
        self.left_out = left_out
        self.parents, self.names, self.paths, self.known = [-1], [""], [0], {}
        self.marks: dict[int, frozenset[str]] = {}
        self.topics: set[int] = set()
        self.stack: list[tuple[str, int, bool]] = [("", 0, False)]
        self.open: dict[str, int] = {}
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = next(k for k in range(len(self.stack) - 1, -1, -1) if k == 0 or self.stack[k][0] in BLOCKS or self.stack[k][1] in self.marks)
            self.blocks.append((self.stack[at][1], text, self.links))
        self.text, self.links = [], 0

    def push(self, name: str, rest: str) -> None:
        label, out, marks, sure = _label(name, rest, bool(self.open.get("article") or self.open.get("main")))
        _, parent, hidden = self.stack[-1]
        if self.left_out is not None:
            out |= len(self.parents) in self.left_out
        elif marks and not (hidden or out) and (sure or name not in HEADINGS):
            self.flush()
            self.marks[len(self.parents)] = marks
            if not sure:
                self.topics.add(len(self.parents))
        self.stack.append((name, len(self.parents), hidden or out))
        self.parents.append(parent)
        self.names.append(name)
        self.paths.append(self.known.setdefault((self.paths[parent], label), len(self.known) + 1))
        self.open[name] = self.open.get(name, 0) + 1

    def pop(self, names: set[str], within: set[str] = frozenset()) -> None:
        """Close elements up to the innermost one in ``names``, unless one in ``within`` is nearer."""
        if not any(self.open.get(n) for n in names):
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k][0] in names:
                if any(element in self.marks for _, element, _ in self.stack[k:]):
                    self.flush()
                for name, _, _ in self.stack[k:]:
                    self.open[name] -= 1
                del self.stack[k:]
                return
            if self.stack[k][0] in within:
                return

    def add(self, text: str) -> None:
        if text and not self.stack[-1][2]:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if self.open.get("a"):
                self.links += len(text)


def read_blocks(html: str, left_out: set[int] | None = None) -> _Page:
    """The page with its blocks (element, text, characters in links) in page order, and the parent, name,
    path and excluded words of each element; elements are numbered as they open."""
    page, at = _Page(left_out), 0
    for tag in TAG.finditer(html):
        page.add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            page.flush()
        elif name in ("br", "td", "th"):
            page.add(" ")
        if tag["end"]:
            page.pop({name}, BLOCKS - {name} if name not in BLOCKS else frozenset())
        else:
            if name in BLOCKS:
                page.pop({"p"}, {"button", "td", "th", "table"})
            if name in CLOSES:
                page.pop(*CLOSES[name])
            if name not in VOID:
                page.push(name, tag["rest"])
    page.add(html[at:])
    page.flush()
    return page


def _ends(parents: list[int]) -> list[int]:
    """The last element inside each element."""
    last = list(range(len(parents)))
    for k in range(len(parents) - 1, 0, -1):
        last[parents[k]] = max(last[parents[k]], last[k])
    return last


def _is_menu(block: tuple[int, str, int]) -> bool:
    return block[2] >= 0.7 * len(block[1]) and not PUNCTUATION.search(block[1])


def _high(page: _Page, blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """Whether each block is on a path with a high score."""
    paths = np.array([page.paths[b[0]] for b in blocks])
    size = np.array([len(b[1]) - b[2] for b in blocks], float).clip(0)
    marks = np.array([len(PUNCTUATION.findall(b[1])) for b in blocks], float)
    n = len(page.known) + 1
    count = np.maximum(np.bincount(paths, minlength=n), 1)
    ratio = np.log1p(np.bincount(paths, size, n) / count) * np.log1p(np.bincount(paths, marks, n) / count)
    along = np.pad(ratio[paths], 1, mode="edge")
    smooth = (along[:-2] + 2 * along[1:-1] + along[2:]) / 4
    score = np.bincount(paths, smooth, n) / count
    return score[paths] >= THRESHOLD * score[paths].max()


def _named_out(page: _Page) -> set[int]:
    """The elements to leave out for words in their class or id: all but layout wrappers."""
    last, (held, spoken, every) = _ends(page.parents), np.zeros((3, len(page.parents) + 1))
    texts = [b for b in page.blocks if not _is_menu(b)]
    for block, high in zip(texts, _high(page, texts) if texts else []):
        size = len(block[1]) - block[2]
        held[block[0] + 1] += high * size
        # a label next to paragraphs gets some of their score, but has no sentences of its own
        spoken[block[0] + 1] += (high and PUNCTUATION.search(block[1]) is not None) * size
        every[block[0] + 1] += size
    held, spoken, every = np.cumsum(held), np.cumsum(spoken), np.cumsum(every)
    share = lambda k: (held[last[k] + 1] - held[k]) / max(held[-1], 1)
    scores_high = lambda k: 0 < every[last[k] + 1] - every[k] <= (spoken[last[k] + 1] - spoken[k]) / MOST
    articles = [k for k, name in enumerate(page.names) if name in ARTICLES and k not in page.marks]
    named: dict[str, list[int]] = {}
    for k, marks in page.marks.items():
        replies = not DISCUSSION.isdisjoint(marks)
        article = bisect_left(articles, k) < bisect_right(articles, last[k])
        # replies can be article elements too, so one inside proves less there
        wrapper = share(k) > (MOST if article else NEARLY_ALL) if replies else article or share(k) > MOST
        topic = k in page.topics and scores_high(k)
        if page.names[k] not in ("html", "body", *ARTICLES) and not (wrapper or topic):
            named.setdefault("" if replies else min(marks), []).append(k)
    out: set[int] = set()
    for word, elements in named.items():
        total, end = 0.0, -1
        for k in elements:
            if k > end:
                total, end = total + share(k), last[k]
        # a word on most of the text, in many small elements, names parts of the layout
        if total <= (NEARLY_ALL if not word else MOST):
            out.update(elements)
    return out


def _content(page: _Page, chosen: list[int], menus: list[int]) -> tuple[int, int]:
    """First and last element of the content around the ``chosen`` elements; ``menus`` are elements of link text, in order."""
    parents, names, last = page.parents, page.names, _ends(page.parents)
    top, other = min(chosen), max(chosen)
    while top != other:
        top, other = min(top, other), parents[max(top, other)]
    while names[top] not in CONTAINERS:
        top = parents[top]
    around = [top]
    while around[-1]:
        around.append(parents[around[-1]])
    articles = [k for k in around if names[k] in ARTICLES]
    if articles:
        top = articles[-1]
    else:
        links = lambda k: bisect_right(menus, last[k]) - bisect_left(menus, k)
        top = min(k for k in around if links(k) == links(top))
    return top, last[top]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null, empty and text-free pages."""
    page = read_blocks(html or "")
    if page.marks:
        page = read_blocks(html, _named_out(page))
    if not page.blocks:
        return ""
    # blocks of link text do not show where the content is, but those inside it belong to it
    blocks = [b for b in page.blocks if not _is_menu(b)] or page.blocks
    high = _high(page, blocks)
    chosen = [b[0] for b, good in zip(blocks, high) if good]
    menus = sorted(b[0] for b in page.blocks if _is_menu(b) and page.names[b[0]] not in HEADINGS)
    first, last = _content(page, chosen, menus)
    inside = lambda a, b: bisect_right(menus, b) - bisect_left(menus, a)
    for title in (b[0] for b in page.blocks if page.names[b[0]] == "h1"):
        wider = (first, last) if first <= title <= last else _content(page, [title, *chosen], menus)
        if inside(*wider) == inside(first, last):
            first, last = min(first, wider[0]), max(last, wider[1])
    return "\n".join(b[1] for b in page.blocks if first <= b[0] <= last)


def extract(pages: DataFrame, name: str = "text") -> tuple[DataFrame, str]:
    """``pages`` with the main text of ``html`` in a new string column, and that column's name.

    White space within a block becomes one space and character references are decoded. Every page
    gives one row; null and empty pages have an empty text. Other columns pass through.
    """
    name = fresh_name(pages.columns, name)
    texts = lambda html: pa.array([main_text(page.as_py()) for page in html], pa.string())
    return append_column(pages, ["html"], name, T.StringType(), texts), name
