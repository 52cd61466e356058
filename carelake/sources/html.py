"""Saved portal pages parsed into structured columns, one pass per page.

HTML cannot be parsed with column expressions, so a ``mapInPandas`` step runs
the standard-library parser on each page inside the executors (Arrow batches,
no driver involvement) and emits arrays of rows, links, pairs and text lines.
Every extraction rule downstream is a native column expression over them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p",
         "pre", "section", "table", "tbody", "tfoot", "thead", "tr", "ul", "html", "title"}
HIDDEN = {"script", "style", "noscript", "template", "head"}
# Start tags that close an open element of the listed kinds (implied end tags).
IMPLIED_CLOSE = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
                 "dd": {"dt", "dd"}, "li": {"li"}, "p": {"p"}, "option": {"option"}}
_WS = re.compile(r"\s+")

PAGE_SCHEMA = (
    "page_id bigint, url string, source_initial string, fetched_at timestamp, h2 string, lines array<string>, "
    "roster array<struct<position:bigint, in_table:boolean, link_text:string, href:string, cells:array<string>, "
    "row_text:string>>, "
    "links array<struct<position:bigint, text:string, href:string, row_first_cell:string, "
    "row_cells:array<string>>>, "
    "pairs array<struct<kind:string, label:string, value:string>>, "
    "title string, prints array<string>, embeds array<string>, references array<string>"
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, dict(attrs), [], parent


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        closes = IMPLIED_CLOSE.get(tag)
        if closes:
            n = self.cur
            while n is not None and n.tag not in ("table", "tbody", "thead", "tfoot", "dl", "ul", "ol", "#root", "select"):
                if n.tag in closes:
                    self.cur = n.parent
                    break
                n = n.parent
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


def walk(node: Node):
    """All elements below ``node`` in page order, however deep they lie."""
    todo = [c for c in reversed(node.children) if isinstance(c, Node)]
    while todo:
        n = todo.pop()
        yield n
        todo.extend(c for c in reversed(n.children) if isinstance(c, Node))


def text_of(node: Node) -> str:
    out, todo = [], node.children[::-1]
    while todo:
        c = todo.pop()
        if isinstance(c, str):
            out.append(c)
        elif c.tag not in HIDDEN:
            todo.extend(reversed(c.children))
    return "".join(out)


def norm(s: str | None) -> str:
    return _WS.sub(" ", s or "").strip()


def inner_lines(node: Node) -> list[str]:
    """Visible text split at newlines and block boundaries; table cells are tab-separated."""
    buf: list[str] = []
    todo = node.children[::-1]
    while todo:
        c = todo.pop()
        if isinstance(c, str):
            buf.append(c)
        elif c.tag not in HIDDEN:
            if c.tag in BLOCK:
                buf.append("\n")
                todo.append("\n")
            elif c.tag in ("td", "th"):
                buf.append("\t")
            todo.extend(reversed(c.children))
    return [ln for ln in (norm(x) for x in "".join(buf).split("\n")) if ln]


def _row_of(node: Node) -> Node | None:
    n = node.parent
    while n is not None and n.tag != "tr":
        n = n.parent
    return n


def _cells(tr: Node, tags: tuple[str, ...] = ("td", "th")) -> list[Node]:
    return [c for c in tr.children if isinstance(c, Node) and c.tag in tags]


def absolute(base: str | None, reference: str) -> str:
    """``reference`` as a full URL of the page ``base``; one that is no URL stays as it is."""
    try:
        return urljoin(base or "", reference.strip())
    except ValueError:
        return reference


def page_record(page_id, url, html, source_initial=None, fetched_at=None) -> dict:
    root = parse(html)
    nodes = list(walk(root))
    h2 = next((norm(text_of(n)) for n in nodes if n.tag == "h2"), None)
    body = next((n for n in nodes if n.tag == "body"), root)
    roster = []
    tbody = next((n for n in nodes if n.tag == "tbody" and n.attrs.get("id") == "sortTable1"), None)
    if tbody is not None:
        pos = 0
        for tr in (n for n in walk(tbody) if n.tag == "tr"):
            pos += 1
            a = next((n for n in walk(tr) if n.tag == "a"), None)
            roster.append({"position": pos, "in_table": True, "link_text": norm(text_of(a)) if a else None,
                           "href": a.attrs.get("href") if a else None,
                           "cells": [norm(text_of(td)) for td in _cells(tr, ("td",))], "row_text": norm(text_of(tr))})
    links = []
    pos = 0
    for n in nodes:
        if n.tag == "a" and norm(text_of(n)) == "Print View":
            pos += 1
            tr = _row_of(n)
            tds = _cells(tr, ("td",)) if tr is not None else []
            links.append({"position": pos, "text": "Print View", "href": n.attrs.get("href"),
                          "row_first_cell": norm(text_of(tds[0])) if tds else None,
                          "row_cells": [norm(text_of(td)) for td in tds]})
    pairs = []
    for tr in (n for n in nodes if n.tag == "tr"):
        texts = [t for t in (norm(text_of(c)) for c in _cells(tr)) if t]
        if len(texts) >= 2:
            pairs.append({"kind": "table", "label": texts[0], "value": " ".join(texts[1:])})
    for n in nodes:
        if n.tag == "dt" and n.parent is not None:
            sibs = [c for c in n.parent.children if isinstance(c, Node)]
            i = sibs.index(n)
            if i + 1 < len(sibs) and sibs[i + 1].tag == "dd":
                pairs.append({"kind": "dl", "label": norm(text_of(n)), "value": norm(text_of(sibs[i + 1]))})
    ids: dict[str, Node] = {}
    for n in nodes:
        if n.attrs.get("id"):
            ids.setdefault(n.attrs["id"], n)
    for n in nodes:
        if n.tag == "label" and n.attrs.get("for"):
            t = ids.get(n.attrs.get("for"))
            if t is not None:
                v = t.attrs.get("value")
                pairs.append({"kind": "label", "label": norm(text_of(n)),
                              "value": norm(v if v is not None else text_of(t))})
    lines = inner_lines(body)
    for ln in lines:
        i = ln.find(":")
        if len(ln) >= 5 and 0 < i < len(ln) - 1:
            pairs.append({"kind": "line", "label": norm(ln[:i]), "value": norm(ln[i + 1:])})
    pairs = [p for p in pairs if p["label"] and p["value"]]
    embeds = []
    for n in nodes:
        if n.tag in ("iframe", "embed") and n.attrs.get("src"):
            embeds.append(absolute(url, n.attrs["src"]))
        elif n.tag == "object" and n.attrs.get("data"):
            embeds.append(absolute(url, n.attrs["data"]))
    prints = [absolute(url, link["href"]) for link in links if link["href"]]
    references = [absolute(url, n.attrs[a]) for n in nodes for a in ("src", "href") if n.attrs.get(a)]
    title = next((norm(text_of(n)) for n in nodes if n.tag == "title"), None)
    return {"page_id": page_id, "url": url, "source_initial": source_initial, "fetched_at": fetched_at, "h2": h2, "lines": lines, "roster": roster, "links": links,
            "pairs": pairs, "title": title, "prints": prints, "embeds": embeds, "references": references}


def _parse_batches(batches):
    for pdf in batches:
        recs = [page_record(int(r.page_id), r.url, r.html, r.source_initial, r.fetched_at)
                for r in pdf.itertuples(index=False)]
        yield pd.DataFrame(recs, columns=["page_id", "url", "source_initial", "fetched_at", "h2", "lines", "roster",
                                          "links", "pairs", "title", "prints", "embeds", "references"])


def parse_pages(saved_pages: DataFrame) -> DataFrame:
    """One structured row per saved page (parsed inside the executors)."""
    cols = ["page_id", "url", "html", "source_initial", "fetched_at"]
    return saved_pages.select(*cols).mapInPandas(_parse_batches, PAGE_SCHEMA)
