"""A forgiving reader of web pages: a page becomes a tree of elements and text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBER = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title".split())
_RAW_END = {name: re.compile(f"</{name}", re.I) for name in RAW}
BLOCKS = frozenset("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements that end an open paragraph, and those that end an open element of their own kind.
_ENDS_PARAGRAPH = BLOCKS - {"br", "td", "th", "tr", "tbody", "thead", "tfoot", "option"}
_ENDS_SAME = frozenset("li option tr td th dd dt".split())
_ENDS_OTHERS = _ENDS_PARAGRAPH | _ENDS_SAME
#: Elements that keep such an end from reaching further out.
_LIMITS = frozenset("ul ol dl table select article section div body button".split())
#: Depth of the tree; elements further in become neighbours.
DEEPEST = 200


@dataclass(slots=True)
class Element:
    name: str
    #: Name with its class, id and role, digits aside: equal for elements that play one part in a site's template.
    key: str
    children: list = field(default_factory=list)


def _key(name: str, rest: str) -> str:
    marks = [next(filter(None, m.groups()[1:]), "") for m in _MARK.finditer(rest)] if "=" in rest else []
    if not marks:
        return name
    return " ".join([name, *_NUMBER.sub("0", " ".join(marks)).lower().split()])


def parse(page: str) -> Element:
    """The tree of a page.  Missing and surplus end tags are tolerated; character references are decoded in text."""
    root = Element("", "")
    open_elements, at = [root], 0
    while True:
        m = _TOKEN.search(page, at)
        text = page[at:m.start() if m else len(page)]
        if text:
            open_elements[-1].children.append(html.unescape(text) if "&" in text else text)
        if not m:
            return root
        at = m.end()
        end, name, rest = m.groups()
        if not name:
            continue
        name = name.lower()
        if end:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].name == name:
                    del open_elements[i:]
                    break
            continue
        if name in _ENDS_OTHERS:
            _close(open_elements, name)
        element = Element(name, _key(name, rest))
        open_elements[-1].children.append(element)
        if name in RAW:
            stop = _RAW_END[name].search(page, at)
            inside = page[at:stop.start() if stop else len(page)]
            element.children.append(html.unescape(inside) if name in ("title", "textarea") else inside)
            at = page.find(">", stop.end()) + 1 if stop else len(page)
            at = at or len(page)
        elif name not in VOID and not rest.endswith("/") and len(open_elements) < DEEPEST:
            open_elements.append(element)


def _close(open_elements: list[Element], name: str) -> None:
    """End the elements that the start of ``name`` ends."""
    ends = {"p"} if name in _ENDS_PARAGRAPH else set()
    if name in _ENDS_SAME:
        ends |= {"dd", "dt"} if name in ("dd", "dt") else {"td", "th"} if name in ("td", "th") else {name}
    if not ends:
        return
    for i in range(len(open_elements) - 1, 0, -1):
        if open_elements[i].name in ends:
            del open_elements[i:]
            return
        if open_elements[i].name in _LIMITS:
            return


def pieces(element: Element, skip=lambda e: e.name in RAW and e.name != "textarea", gap: str = "\n") -> list[str]:
    """The text within an element in page order, with ``gap`` at the edges of blocks; elements that ``skip`` names are left out."""
    out: list[str] = []

    def walk(e: Element) -> None:
        edge = e.name in BLOCKS
        if edge:
            out.append(gap)
        for child in e.children:
            if isinstance(child, str):
                out.append(child)
            elif not skip(child):
                walk(child)
        if edge:
            out.append(gap)

    walk(element)
    return out


def text_lines(page: str) -> list[str]:
    """The text of a page, one line for each block, without scripts, styles and titles.

    Reads the tags in one pass and builds no tree, for callers that need no structure.
    """
    lines, line, at = [], [], 0
    while m := _TOKEN.search(page, at):
        if m.start() > at:
            line.append(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name in BLOCKS:
            lines.append(line)
            line = []
        elif name in RAW and not m["end"]:
            stop = _RAW_END[name].search(page, at)
            if name == "textarea":
                line.append(page[at:stop.start() if stop else len(page)])
            at = (page.find(">", stop.end()) + 1 if stop else 0) or len(page)
    lines.append([*line, page[at:]])
    texts = (" ".join("".join(html.unescape(t) if "&" in t else t for t in line).split()) for line in lines if line)
    return [text for text in texts if text]
