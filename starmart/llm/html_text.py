"""HTML to text by layout: what a reader sees, with its blocks, lists and tables.

A tokenizer splits the page into tags and text.  The tree builder keeps the path
of open elements, closes elements whose end tags HTML lets authors leave out, and
knows which subtrees are invisible.  The renderer writes visible text as the tree
is built: blocks start on new lines, paragraphs and headings are set apart by an
empty line, list items get markers and indents, and table cells are aligned in
columns.  Nothing visible is dropped, navigation and footers included.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

from pyspark.sql import Column

from starmart.llm.workers import text_function

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
HIDING_STYLE = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)")
PRE_LINES = re.compile(r"\r\n?|\n")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())  # content up to the end tag isn't markup
INVISIBLE = frozenset("head title script style template iframe noembed noframes datalist audio video object".split())
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
HTML_SPACE = " \t\n\f\r"
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main menu nav option optgroup section summary caption center search".split()
)
# A start tag ends these open elements, unless one of the listed containers lies between.
ENDS = {
    **{tag: (("p",), ("table", "td", "th", "button")) for tag in BLOCKS - {"html", "body", "option", "optgroup"}},
    "li": (("p", "li"), ("ul", "ol", "menu")),
    "dt": (("p", "dt", "dd"), ("dl",)),
    "dd": (("p", "dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("td", "th", "tr", "caption"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    **{tag: (("td", "th", "tr", "thead", "tbody", "tfoot", "caption"), ("table",)) for tag in ("thead", "tbody", "tfoot")},
    "body": (("head",), ()),
}
# An end tag closes nothing beyond the innermost of these; parts of a table are only held back by a table in them.
BORDERS = ("table", "td", "th", "caption", "button")
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
WIDEST_CELL = 40  # characters; longer cells are written in full but don't widen their column


def hides_content(tag: str, attributes: str) -> bool:
    """Whether an element is invisible by its tag, its attribute ``hidden`` or its style."""
    if tag in INVISIBLE:
        return True
    values: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        values.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")  # of repeated attributes the first counts
    return "hidden" in values or bool(HIDING_STYLE.search(unescape(values.get("style", "")))) or (tag == "dialog" and "open" not in values)


class Flow:
    """Lines of one block context: the page, or a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.prefix = ""
        self.gap = False

    def end_line(self, spaced: bool = False) -> None:
        text = " ".join("".join(self.inline).split())
        self.inline.clear()
        if text:
            self.write(text)
        self.gap |= spaced

    def write(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(self.prefix + line)
        self.prefix = " " * len(self.prefix)


class Renderer:
    """Builds the path of open elements and renders as it goes."""

    def __init__(self):
        self.path: list[tuple[str, bool]] = []  # tag, and whether it hides its content
        self.open: Counter[str] = Counter()
        self.depths: dict[str, list[int]] = defaultdict(list)  # where each tag stands in the path
        self.hidden = 0
        self.flows = [Flow()]
        self.tables: list[list[list[list[str]]]] = []  # per open table, rows of cells of lines
        self.lists: list[tuple[int, str]] = []  # number of the next item (0: bullets), prefix around the list

    def end_head(self) -> None:
        """Close a head that content of the body follows directly: both of its tags and the body's may be left out."""
        if self.path and self.path[-1][0] == "head":
            self.close()

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            self.imply_ends(*ENDS[tag])
        if tag in VOID:
            if tag in ("br", "hr") and not self.hidden:
                self.flows[-1].end_line(tag == "hr")
            return
        hides = hides_content(tag, attributes)
        self.depths[tag].append(len(self.path))
        self.path.append((tag, hides))
        self.open[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.end_line(tag in SPACED and not (self.lists and tag in ("ul", "ol")))
        if tag in ("ul", "ol"):
            self.lists.append((int(tag == "ol"), flow.prefix))
        elif tag == "li":
            number, around = self.lists[-1] if self.lists else (0, "")
            around = " " * len(around)
            flow.prefix = around + (f"{number}. " if number else "- ")
            if self.lists:
                self.lists[-1] = (number + 1 if number else 0, around)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())

    def imply_ends(self, tags: tuple[str, ...], containers: tuple[str, ...]) -> None:
        if not any(self.open[t] for t in tags):
            return
        lowest = None
        for depth in range(len(self.path) - 1, -1, -1):
            if self.path[depth][0] in containers:
                break
            if self.path[depth][0] in tags:
                lowest = depth
                if not any(self.open[t] > 1 for t in tags) and len(tags) == 1:
                    break
        if lowest is not None:
            while len(self.path) > lowest:
                self.close()

    def end(self, tag: str) -> None:
        if tag == "p" and not self.open["p"] and not self.hidden:
            self.flows[-1].end_line(True)
        borders = () if tag in ("table", "body", "html") else ("table",) if tag in TABLE_PARTS else BORDERS
        if self.open[tag] and all(self.depths[tag][-1] >= self.depths[b][-1] for b in borders if self.depths[b]):
            while self.path[-1][0] != tag:
                self.close()
            self.close()

    def close(self) -> None:
        tag, hides = self.path.pop()
        self.open[tag] -= 1
        self.depths[tag].pop()
        if self.hidden:
            self.hidden -= hides
            return
        flow = self.flows[-1]
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            flow.end_line()
            self.tables[-1][-1].append(self.flows.pop().lines)
        elif tag == "table" and self.tables:
            flow.end_line()
            rows = self.tables.pop()
            flow.gap = True
            for line in aligned(rows):
                flow.write(line)
            flow.gap = True
        elif tag in BLOCKS:
            if tag == "pre" and flow.inline:
                flow.write("".join(flow.inline).rstrip())
                flow.inline.clear()
            flow.end_line(tag in SPACED and len(self.lists) < 2)
            if tag in ("ul", "ol") and self.lists:
                flow.prefix = self.lists.pop()[1]
            elif tag == "li":
                flow.prefix = self.lists[-1][1] if self.lists else ""

    def text(self, value: str) -> None:
        if value.strip(HTML_SPACE):
            self.end_head()
        if self.hidden or not value:
            return
        value = unescape(value) if "&" in value else value
        if self.open["pre"] or self.open["textarea"]:
            flow = self.flows[-1]
            first, *rest = PRE_LINES.split(value)
            flow.inline.append(first)
            for line in rest:
                flow.write("".join(flow.inline).rstrip()) if flow.inline else None
                flow.inline = [line]
        else:
            self.flows[-1].inline.append(value)

    def finish(self) -> str:
        while self.path:
            self.close()
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines)


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines whose columns start at the same place."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(WIDEST_CELL, max(map(len, cell), default=0)))
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)]
            lines.append(" | ".join(cells).rstrip())
    return lines


def visible_text(html: str) -> str:
    """The text that a page shows.  Broken markup never fails; what can't be a tag is text."""
    page, at = Renderer(), 0
    last = html.rfind(">") + 1  # no tag ends later, so none is looked for there
    while at < last and (token := TOKEN.search(html, at, last)):
        page.text(html[at : token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(html)
        name = token[2] or token[5]
        if not name:
            continue
        tag = name.lower()
        if token[1] or token[4]:
            page.end(tag)
            continue
        page.start(tag, token[3] or token[6] or "")
        if tag in RAW:
            finish = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(html, at)
            end = finish.start() if finish else len(html)
            page.text(html[at:end])
            at = end
    page.text(html[at:].partition("<!--")[0])
    return page.finish()


def html_text_column(html: Column) -> Column:
    """Visible text of each page; NULL stays NULL and an empty page gives an empty text."""
    return text_function(lambda value: None if value is None else visible_text(value), "string")(html)
