"""A small HTML reader for shop pages, used inside Arrow batches on executors.

It builds a light element tree with the standard library's tokenizer,
closing elements whose end tags are implied (an open ``li`` by the next
``li``, table cells by the next cell or row, a ``p`` by a following block),
and answers the few selectors the extractors need.  Typing and validation
of the extracted strings happen afterwards in Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
# Start tags that close an open <p>.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
            "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul", "li",
            "dd", "dt"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes

    def _nodes(self):
        """All nodes below this one in document order, however deep they are nested."""
        waiting = self.children[::-1]
        while waiting:
            node = waiting.pop()
            yield node
            if isinstance(node, Element):
                waiting.extend(reversed(node.children))

    def iter(self):
        return (node for node in self._nodes() if isinstance(node, Element))

    def find_all(self, tag: str):
        return [e for e in self.iter() if e.tag == tag]

    def find(self, tag: str):
        for e in self.iter():
            if e.tag == tag:
                return e
        return None

    def text(self) -> str:
        """Text nodes in document order, each stripped of white space, joined with nothing."""
        return "".join(node.strip() for node in self._nodes() if isinstance(node, str))

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _open(self, tag: str) -> bool:
        return any(e.tag == tag for e in self.stack[1:])

    def _close(self, tag: str, stop_at: set[str] | None = None) -> None:
        """Pop up to and including the innermost open ``tag`` (not past ``stop_at``)."""
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                del self.stack[i:]
                return
            if stop_at and name in stop_at:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close("p", stop_at={"button", "table", "td", "th"})
        if tag == "li":
            self._close("li", stop_at={"ul", "ol"})
        elif tag in ("dd", "dt"):
            self._close("dd", stop_at={"dl"})
            self._close("dt", stop_at={"dl"})
        elif tag in ("td", "th"):
            self._close("td", stop_at={"tr", "table"})
            self._close("th", stop_at={"tr", "table"})
        elif tag == "tr":
            self._close("tr", stop_at={"table"})
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        elif tag == "option":
            self._close("option", stop_at={"select"})
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs},
                       self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in HEADINGS and not self._open(tag):
            for h in HEADINGS:
                if self._open(h):
                    self._close(h)
                    return
        if self._open(tag):
            self._close(tag)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):  # the tokenizer splits text at a stray "<" or end tag
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Element("#comment", {}, self.stack[-1]))


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _inside(node: Element, tag: str, cls: str | None = None) -> bool:
    return any(a.tag == tag and (cls is None or a.has_class(cls)) for a in node.ancestors())


def listing_links(html: str | None) -> tuple[list[str], str | None]:
    """Product hrefs (``article.product_pod h3 a``, document order, duplicates kept)
    and the first next-page href (``li.next a``) or None."""
    root = parse(html)
    hrefs, next_href = [], None
    for a in root.find_all("a"):
        href = a.attrs.get("href")
        if href is None:
            continue
        if any(h.tag == "h3" and _inside(h, "article", "product_pod") for h in a.ancestors()):
            hrefs.append(href)
        if next_href is None and _inside(a, "li", "next"):
            next_href = href
    return hrefs, next_href


def product_fields(html: str | None) -> dict:
    """Raw product fields as strings; the typing rules live in Spark expressions.

    title: text of the first ``div.product_main h1``; crumbs: texts of
    ``ul.breadcrumb li a``; rating_tag: whether a ``p.star-rating`` exists and
    rating_word its first other class; attributes: th text -> td text of each
    row of ``table.table.table-striped`` (last duplicate wins).
    """
    root = parse(html)
    title = None
    for h1 in root.find_all("h1"):
        if _inside(h1, "div", "product_main"):
            title = h1.text()
            break
    crumbs = [a.text() for a in root.find_all("a")
              if any(li.tag == "li" and _inside(li, "ul", "breadcrumb") for li in a.ancestors())]
    rating_tag, rating_word = False, None
    for p in root.find_all("p"):
        if p.has_class("star-rating"):
            rating_tag = True
            others = [c for c in p.classes if c != "star-rating"]
            rating_word = others[0] if others else ""
            break
    attributes: dict[str, str] = {}
    for table in root.find_all("table"):
        if not (table.has_class("table") and table.has_class("table-striped")):
            continue
        for tr in table.find_all("tr"):
            th, td = tr.find("th"), tr.find("td")
            if th is not None and td is not None:
                attributes[th.text()] = td.text()
    return {"title": title, "crumbs": crumbs, "rating_tag": rating_tag,
            "rating_word": rating_word, "attributes": attributes}
