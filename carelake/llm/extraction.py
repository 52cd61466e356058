"""Main text of web pages, from the part of the page that a host's pages agree on."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, texts_of, written
from carelake.llm.urls import host_of

# A quote only starts a quoted value right after an equals sign.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their content is not markup; it ends at the first closing tag of the same name.
RAW = frozenset("script style textarea title noscript iframe template svg annotation annotation-xml".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img button "
                   "math mrow mi mo mn ms mtext mspace mstyle msup msub msubsup mfrac msqrt mroot mover munder munderover semantics".split())
# They hold the text of an article itself: a doubtful name alone says nothing about them.
TEXT_TAGS = INLINE | frozenset("p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption".split())
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement sponsored".split())
# An open element of the second kind ends where one of the first begins, unless a boundary lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
BOUNDARY = frozenset("ul ol dl table menu select article section main aside body html td th".split())
BOILERPLATE_TAGS = frozenset("nav footer aside select dialog menu head object".split())
# Elements of these names may be boilerplate, as forms may; how much text they hold decides.
DOUBTFUL_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent discussion disqus feedback footer form header login masthead menu meta modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promotion recommended related replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Whole names that stand for what readers wrote, at any length.
READER_NAMES = frozenset("comment comments comment-list commentlist comments-area comments-section comment-section disqus_thread".split())
# What stands beside an article, not in it.
FRAME_NAMES = frozenset("footer header masthead menu nav navbar navigation".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Doubtful elements with fewer characters outside links and labels are left out; text in others counts for less.
LITTLE, DOUBT = 200, 0.25


class Page:
    """The blocks of text of a page and the elements around them."""

    def __init__(self, html: str):
        # Per element: parent, path, whether it is boilerplate, how much it looks like a main part.
        self.parent, self.path, self.skip, self.weight = [-1], [""], [False], [1.0]
        # Whether it may be boilerplate, holds what readers wrote, belongs to the frame of the page, or is an article.
        self.doubtful, self.readers, self.frame, self.article = [False], [False], [False], [False]
        # Whether only links can show that a doubtful element is boilerplate.
        self.linked = [False]
        # Per block: element, text, characters in links and labels, and what parts it from the block before.
        self.blocks: list[tuple[int, str, int, str]] = []
        self._parse(html)
        self.plain = [0] * len(self.parent)
        for element, text, links, _ in self.blocks:
            if not self.skip[element]:
                self.plain[element] += max(0, len(text) - links)
        whole = [0] * len(self.parent)
        for element, text, _, _ in self.blocks:
            whole[element] += len(text)
        for element in range(len(self.parent) - 1, 0, -1):
            self.plain[self.parent[element]] += self.plain[element]
            whole[self.parent[element]] += whole[element]
            if self.linked[element] and 2 * self.plain[element] > whole[element]:
                self.doubtful[element] = False

    def _open(self, parent: int, tag: str, attributes: str, in_article: bool) -> int:
        found = [(k.lower(), v.strip("\"'").lower()) for k, v in _NAMES.findall(attributes)] if "=" in attributes else []
        names = " ".join(v for _, v in found)
        words = set(re.findall("[a-z]+", names))
        skip = tag in BOILERPLATE_TAGS or (tag == "header" and not in_article) or "hidden" in attributes.split()
        judged = ""
        if tag not in HEADINGS and tag not in ("html", "body", "article", "main"):
            # The id of a paragraph or of a piece of text is a link target that tells its subject.
            judged = " ".join(v for k, v in found if k != "id" or (tag != "p" and tag not in INLINE))
        doubts = DOUBTFUL_NAMES.intersection(re.findall("[a-z]+", judged))
        self.linked.append(tag in TEXT_TAGS and ADVERT_NAMES.isdisjoint(judged.split()))
        if in_article or not words.isdisjoint(("article", "entry", "post", "story")):
            doubts -= {"header"}
        self.doubtful.append(tag == "form" or bool(doubts))
        self.readers.append(not READER_NAMES.isdisjoint(judged.split()))
        self.frame.append(not in_article and (tag in ("nav", "header", "footer") or (
            not doubts.isdisjoint(FRAME_NAMES) and words.isdisjoint(("article", "entry", "post", "story")))))
        self.article.append(tag in ("article", "main"))
        label = f"{self.path[parent]}>{tag}.{re.sub('[0-9]+', '#', names)}"
        self.parent.append(parent)
        self.path.append(xxhash.xxh64_hexdigest(label))
        self.skip.append(skip or self.skip[parent])
        self.weight.append(1.25 if tag in ("article", "main") or not words.isdisjoint(CONTENT_NAMES) else 1.0)
        return len(self.parent) - 1

    def _parse(self, html: str) -> None:
        stack, parts, links, at, in_link, articles = [("", 0)], [], 0, 0, 0, 0
        lower, gap = None, "\n"
        # How many elements of each tag are open, and whether the block has text outside buttons.
        open_tags, in_button, bare = Counter(), 0, False

        def close_block(within: bool = False):
            """End a block; ``within`` a line of text, the next one goes on with it."""
            nonlocal parts, links, gap, bare
            # A button within a sentence belongs to it; buttons alone are controls.
            raw = unescape("".join(parts)) if bare else ""
            text = " ".join(raw.split())
            if text:
                self.blocks.append((stack[-1][1], text, links, " " if gap == "" and raw[0].isspace() else gap))
                gap = " " if raw[-1].isspace() else ""
            elif raw and gap == "":
                gap = " "
            if not within:
                gap = "\n"
            parts, links, bare = [], 0, False

        def pop_to(depth: int):
            nonlocal in_link, articles
            for tag, _ in stack[depth:]:
                in_link = 0 if tag in ("a", "label") else in_link
                articles -= tag in ("article", "main")
                open_tags[tag] -= 1
            del stack[depth:]

        def last_open(tags, limits=frozenset()) -> int:
            if not any(open_tags[tag] for tag in tags):
                return 0  # without a walk over all that is open, however deep a broken page is
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in tags:
                    return depth
                if stack[depth][0] in limits:
                    break
            return 0

        while match := _TAG.search(html, at):
            if match.start() > at:
                parts.append(html[at:match.start()])
                links += (match.start() - at) * (in_link > 0)
                bare = bare or not in_button and not html[at:match.start()].isspace()
            at = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "br":
                    parts.append(" ")
                elif tag in ("a", "label"):
                    in_link = 0 if closing else 1
                elif tag == "button":
                    in_button = 0 if closing else 1
                if not attributes or tag in VOID or "=" not in attributes:
                    if not closing or not last_open((tag,), BOUNDARY):
                        continue
            if tag in RAW and not closing:
                lower = html.lower() if lower is None else lower
                end = lower.find(f"</{tag}", at)
                end = len(html) if end < 0 else end
                at = end if end == len(html) else (lower.find(">", end) + 1 or len(html))
                continue
            if tag in VOID:
                close_block()
                continue
            if closing:
                depth = last_open((tag,))
                if depth:
                    close_block(tag in INLINE)
                    pop_to(depth)
                elif tag == "p":
                    close_block()
                continue
            if tag in INLINE:
                element = self._open(stack[-1][1], tag, attributes, articles > 0)
                if (self.skip[element] or self.doubtful[element]) and not self.skip[stack[-1][1]]:
                    close_block(True)
                    stack.append((tag, element))
                    open_tags[tag] += 1
                continue
            close_block()
            if depth := last_open(("p",), BOUNDARY) or last_open(ENDS.get(tag, ()), BOUNDARY - {"td", "th"}):
                pop_to(depth)
            stack.append((tag, self._open(stack[-1][1], tag, attributes, articles > 0)))
            open_tags[tag] += 1
            articles += tag in ("article", "main")
        parts.append(html[at:])
        bare = bare or not in_button
        close_block()

    def best(self) -> int:
        """The element that holds most of the text outside links; text counts less for each level further up and each doubtful element around it."""
        score, trust = [0.0] * len(self.parent), [1.0] * len(self.parent)
        for element in range(1, len(trust)):
            trust[element] = trust[self.parent[element]] * (DOUBT if self.doubtful[element] else 1)
        for element, text, links, _ in self.blocks:
            if not self.skip[element]:
                # A paragraph speaks for what it stands in, not for itself.
                score[max(self.parent[element], 0)] += max(0, len(text) - 2 * links) * trust[element]
        for element in range(len(score) - 1, 0, -1):
            score[self.parent[element]] += 0.8 * score[element]
        return max(range(len(score)), key=lambda e: (score[e] * self.weight[e], -e))

    def main(self) -> int:
        """The element with the whole article: the best one, or what holds its headline and lead too.

        That is the nearest article or main element around it. Without one it is the highest
        element that adds text, but no frame of the page, reader comments or lists of links.
        """
        best = self.best()
        element = best
        while element > 0:
            if self.article[element]:
                return element
            element = self.parent[element]
        around = self.around([best])
        # Per element: 0 for text, 1 for what is left out anyway, 2 for what no article holds.
        kind = [0] * len(self.parent)
        for element in range(1, len(kind)):
            if element not in around:
                little = self.plain[element] < LITTLE and not self.readers[element]
                kind[element] = kind[self.parent[element]] or (
                    2 if self.frame[element] or (self.doubtful[element] and not little) else int(self.skip[element] or self.doubtful[element]))
        good, bad = [0] * len(kind), [0] * len(kind)
        for element, text, links, _ in self.blocks:
            good[element] += kind[element] == 0 and 2 * links < len(text)
            bad[element] += kind[element] == 2 or (kind[element] == 0 and 2 * links >= len(text))
        for element in range(len(kind) - 1, 0, -1):
            good[self.parent[element]] += good[element]
            bad[self.parent[element]] += bad[element]
        top, element = best, self.parent[best]
        while element > 0 and bad[element] == bad[best]:
            if good[element] > good[top]:
                top = element
            element = self.parent[element]
        return top

    def around(self, elements: list[int]) -> set[int]:
        """The elements and all that they stand in."""
        found = set()
        for element in elements:
            while element >= 0 and element not in found:
                found.add(element)
                element = self.parent[element]
        return found

    def text(self, path: str | None) -> str:
        """The blocks within elements at ``path``, or within the page's own main element if it has none there.

        Doubtful elements in there are left out if they hold little text and less than half of
        it, and what readers wrote is unless nearly all of the text is theirs.
        """
        # Lists of links can have the same path as an article without names.
        roots = [e for e, p in enumerate(self.path) if p == path and self.plain[e] and not self.skip[e]] or [self.main()]
        around, tops = self.around(roots), set(roots)
        inside, readers = [False] * len(self.path), [False] * len(self.path)
        total = written = 0
        for element in range(len(inside)):
            above = self.parent[element]
            inside[element] = element in tops or (above >= 0 and inside[above])
            readers[element] = element not in around and (self.readers[element] or readers[above])
            total += self.plain[element] * (inside[element] and (above < 0 or not inside[above]))
            written += self.plain[element] * (inside[element] and readers[element] and not readers[above])
        out = [False] * len(inside)
        for element in range(1, len(out)):
            plain = self.plain[element]
            out[element] = self.skip[element] or (element not in around and (
                out[self.parent[element]] or (readers[element] and written < 0.9 * total) or (
                    self.doubtful[element] and plain < LITTLE and 2 * plain <= total)))
        parts, before = [], -1
        for n, (element, text, _, gap) in enumerate(self.blocks):
            if inside[element] and not out[element]:
                parts += [gap if before == n - 1 else "\n", text]
                before = n
        return "".join(parts[1:])


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the place of the main text that most pages of a host agree on.

    Each page votes for the tag-and-class path of its main element, with numbers in names
    made equal. Votes are counted in the tasks first; ties go to the path with more text.
    """
    def vote(batches):
        for batch in batches:
            votes, sizes = Counter(), Counter()
            for host, html in zip(texts_of(batch, "host"), texts_of(batch, "html")):
                page = Page(html)
                path = page.path[page.main()]
                if path:
                    votes[host, path] += 1
                    sizes[host, path] += len(html)
            keys = list(votes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([votes[k] for k in keys], pa.int64()), pa.array([sizes[k] for k in keys], pa.int64())],
                ["host", "path", "votes", "size"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        vote, "host string, path string, votes long, size long")
    totals = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("size").alias("size"))
    return totals.groupBy("host").agg(F.max(F.struct("votes", "size", "path"))["path"].alias("path"))


def extract_text(pages: DataFrame, parts: int = 64, broadcast_hosts: int = 200_000) -> DataFrame:
    """``pages`` with ``text``, the main text of their ``html``, and ``n_chars``, its length in code points.

    White space within a block becomes one space, blocks are joined by line ends. Menus,
    headers, footers, side bars, notices, adverts, forms, scripts and reader comments are
    left out; names and forms alone don't make an element one of these if it holds much
    text, and paragraphs, lists and tables go by their names only if they are mostly links.
    The text is taken from the place that the host's pages agree on (see ``host_paths``);
    a page without that place gives the text of its own best part. A null or empty page
    has an empty text. Columns of these names are replaced.

    Pages stay where they are while there are at most ``broadcast_hosts`` hosts. With
    more, the pages of a host meet its path in ``parts`` parts, so a very large host is
    no single task.
    """
    paths = written(host_paths(pages).select(F.col("host").alias("_host"), F.col("path").alias("_path")), "host-paths")
    host = host_of(F.col("url"))
    if paths.count() <= broadcast_hosts:
        placed = pages.join(F.broadcast(paths), host == F.col("_host"), "left")
    else:
        split = paths.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        part = F.pmod(F.xxhash64("url", F.length("html")), F.lit(parts))
        placed = pages.join(split, (host == F.col("_host")) & (part == F.col("_part")), "left").drop("_part")

    def start():
        def compute(batch):
            texts = [Page(html).text(path) for html, path in zip(texts_of(batch, "html"), batch.column("_path").to_pylist())]
            return [texts, [len(t) for t in texts]]
        return compute

    return append_columns(placed, T.StructType([
        T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]), start).drop("_host", "_path")
