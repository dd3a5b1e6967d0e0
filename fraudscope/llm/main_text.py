"""The main text of web pages, found by scoring the tree of elements.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by element, role or class name. Every remaining
paragraph passes points for its length and commas to its parent, half of them to
the next ancestor and a third, a quarter and so on further up. An element's sum
is discounted by the share of its text that stands in links. The element with
most points is kept whole, with those siblings that score well or read like text.
Where it lies in an ``article``, that whole element is kept.

Markup need not be valid: missing end tags are supplied as browsers do, and an
unfinished tag at the end is dropped. Null, empty and text-free pages give ''.
Each page is read by itself, so repeated rows give the same text again.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)([^>]*+)>")  # for an attribute whose quote never ends
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open element of these names, up to the nearest of the second list.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
         "option": ({"option"}, {"select"}), "body": ({"head"}, set())}

_LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template "
    "textarea title".split())
_LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in class names and ids of what is not the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
#: With one of these a name tells what an element has or lacks, as in ``has-sidebar``, not what it is.
_ABOUT_OTHERS = frozenset("has no with without".split())


class _Element:
    __slots__ = ("name", "parent", "children", "size", "linked", "points")

    def __init__(self, name: str, parent: _Element | None):
        self.name, self.parent, self.children = name, parent, []  # children: elements and texts
        self.size = self.linked = 0  # characters of text, and those of them in links
        self.points = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


def _unwanted(name: str, attributes: str) -> bool:
    if name in _LEFT_OUT:
        return True
    if not attributes or name in ("html", "body"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return True
        if key == "role" and value.lower() in _LEFT_OUT_ROLES:
            return True
        if key in ("class", "id"):
            for one in value.split():
                parts = {p.lower() for p in _NAME_PART.findall(one)}
                if parts & _LEFT_OUT_NAMES and not parts & _ABOUT_OTHERS:
                    return True
    return False


def _tree(html: str) -> _Element:
    """The page's elements without those left out; the root has no name."""
    root = _Element("", None)
    # Open elements with what receives their content: None inside a part left out.
    stack: list[tuple[str, _Element | None]] = [("", root)]
    at, end = 0, len(html)

    def close(names: set[str], stop: set[str]) -> None:
        """End the innermost open element of these names, and all in it, unless one of ``stop`` lies between."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in stop:
                return

    while at < end:
        start = html.find("<", at)
        text = html[at:start] if start >= 0 else html[at:]
        if text and stack[-1][1] is not None:
            stack[-1][1].children.append(text)
        if start < 0:
            break
        after = html[start + 1:start + 3]
        if after[:1] in ("!", "?"):
            comment = html.startswith("<!--", start)
            stop = html.find("-->" if comment else ">", start + (2 if comment else 1))
            at = end if stop < 0 else stop + (3 if comment else 1)
            continue
        if not after.lstrip("/")[:1].isalpha() or after == "//":
            if stack[-1][1] is not None:
                stack[-1][1].children.append("<")
            at = start + 1
            continue
        tag = _TAG.match(html, start) or _PLAIN_TAG.match(html, start)
        if not tag:
            break
        at, name = tag.end(), tag[1].lower()
        if after[0] == "/":
            close({name}, set() if name in _BLOCKS else _BLOCKS)
            continue
        if name in _BLOCKS:
            close({"p"}, _BLOCKS - {"p"})
        if name in _ENDS:
            close(*_ENDS[name])
        outer = stack[-1][1]
        if name in _RAW:
            closing = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            at = closing.end() if closing else end
            continue
        element = None
        if outer is not None and not _unwanted(name, tag[2]):
            element = _Element(name, outer)
            outer.children.append(element)
        if name not in _VOID and not (tag[2].endswith("/") and name not in _BLOCKS):
            stack.append((name, element))
    return root


def _measure(root: _Element) -> list[_Element]:
    """Give every element its sizes and points; all elements in page order."""
    order, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        waiting += [c for c in reversed(element.children) if isinstance(c, _Element)]
    for element in reversed(order):  # the innermost first
        own = "".join(c for c in element.children if isinstance(c, str)).strip()
        inner = [c for c in element.children if isinstance(c, _Element)]
        element.size = len(own) + sum(c.size for c in inner)
        element.linked = element.size if element.name == "a" else sum(c.linked for c in inner)
    for element in order:
        # Text of its own makes any block a paragraph; inline elements count to their block.
        if element.name in _BLOCKS and element.name not in _HEADINGS:
            text = [c for c in element.children if isinstance(c, str) or c.name not in _BLOCKS]
            size = sum(len(c.strip()) if isinstance(c, str) else c.size for c in text)
            if not size:
                continue
            commas = sum(c.count(",") for c in text if isinstance(c, str))
            points = (1 + commas + min(size / 100, 3)) * (1 - sum(c.linked for c in text if not isinstance(c, str)) / size)
            holder, share = element.parent if element.name in ("p", "pre", "li", "td", "blockquote") else element, 1
            while holder is not None and share <= 5:
                holder.points += points / share
                holder, share = holder.parent, share + 1
    return order


def _kept(root: _Element) -> list[_Element]:
    """The best container and the siblings that belong to it, in page order."""
    order = _measure(root)
    best = max(order, key=_Element.score)  # the outermost of equals
    holder = best
    while holder is not None and holder.name != "article":
        holder = holder.parent
    best = holder or best
    if best.parent is None:
        return [best]
    least, kept, before = max(10.0, best.score() * 0.2), [], True
    for child in best.parent.children:
        if child is best:
            before = False
        elif not isinstance(child, _Element) or not child.size:
            continue
        elif child.name in _HEADINGS:
            if not before or child.linked * 2 > child.size:
                continue
        elif child.name == "p":
            if child.linked * 4 > child.size:
                continue
        elif child.score() < least:
            continue
        kept.append(child)
    return kept


def _blocks(roots: list[_Element]) -> list[str]:
    """Texts of the blocks in page order, white space made single."""
    blocks, run = [], []

    def flush() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append(text)

    waiting: list[_Element | str | None] = [None, *reversed(roots)]
    while waiting:
        item = waiting.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            run.append(item)
        elif item.name == "br":
            run.append(" ")
        else:
            edge = [None] if item.name in _BLOCKS or item.parent is None else []
            if edge:
                flush()
            waiting += edge + item.children[::-1]
    return blocks


def extract_text(html: str | None) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    return "\n\n".join(_blocks(_kept(_tree(html)))) if html else ""


def main_text(html: Column | str) -> Column:
    """The main text of every page in a column of HTML; a page without any gives ''."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(extract_text, na_action=None)

    return extract(html)
