"""The main text of web pages, by composite text density.

Each element has a density: characters per tag, lowered by the part that
stands in links.  An article's paragraphs are dense and menus are not, so the
element whose children's densities sum up highest holds the article.  On the
path from it to the body, whatever is at least as dense as the path's thinnest
element belongs to the article too, and so do its headings.  Elements that are
named as something else (menus, adverts, comments, forms) do not count, unless
they turn out to be the frame around the whole page.  A name that only partly
says so is a hint, which density has to confirm.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.tables import free_name, map_texts

TAG = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)[^>]*>?)""", re.S)
NAMING = re.compile(r"""(?i)\b(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
RAW = {tag: re.compile(rf"(?i)</{tag}") for tag in ("script", "style", "textarea", "title", "xmp", "iframe", "noscript")}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
# A start tag of the first kind ends an open element of the second, but not beyond the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}

# How surely an element holds no article text: FRAME may be a frame around it, APART often outgrows it.
CONTENT, FRAME, APART, MENU, NEVER = range(5)
TAG_USE = {**dict.fromkeys("""head title script style noscript template textarea button select iframe svg math object canvas audio
    video xmp""".split(), NEVER), "nav": MENU, "menu": MENU, **dict.fromkeys("footer aside form dialog".split(), FRAME)}
# Words in class, id or role that tell what an element is for.
OTHER_USE = frozenset("""ad ads adv advert adverts advertisement advertising adsense adslot banner sponsor sponsored promo
    promotion cookie cookies consent gdpr notice notices notification alert popup modal overlay dialog newsletter subscribe
    subscription signup login sidebar sidenav widget widgets related recommended recommendations share sharing social
    breadcrumb breadcrumbs menu menubar nav navbar navigation pagination pager footer header masthead topbar toolbar comment
    comments commentlist disqus replies respond search skip complementary contentinfo hidden""".split())
# Those of them whose texts are often longer than the article.
APART_WORDS = frozenset("""comment comments commentlist disqus replies respond cookie cookies consent gdpr related recommended
    recommendations""".split())
# What follows these words in a name tells what lies beside or inside the element.
LAYOUT = frozenset("has with no without".split())
# Words that say nothing about the text.  A name with any other word, such as "market-share" or "entry-header",
# may be about the article itself.
PLAIN = frozenset("""area bar block body bottom box btn button buttons col column container content section div element float group
    holder html icon icons id in inner item items js left link links list main mobile desktop outer panel placeholder posts articles
    stories primary right row secondary site slot small large sticky fixed tertiary text title top unit view wrap wrapper zone
    form global list message""".split())
# Words that keep their meaning in any class name, and words that begin classes for an article's topics.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored cookie cookies gdpr disqus".split())
TOPICS = frozenset("category cat tag topic".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A frame leaves at most this many characters of other text outside, and this part of its own.
OUTSIDE_CHARS, OUTSIDE_PART = 200, 0.1


def _named_use(tag: str, attributes: str) -> tuple[int, bool]:
    """What an element's class, id, role or style says about its use, and whether that is a mere hint.

    Classes that list the topics of an article are passed over.

    Ids of headings and paragraphs are made from their text, so they say nothing.
    """
    use, hint = CONTENT, False
    for name, value in NAMING.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" and not value:
            return NEVER, False
        if name == "style":
            if re.search(r"(?i)display\s*:\s*none", value):
                return NEVER, False
            continue
        if name == "id" and (tag == "p" or tag in HEADINGS):
            continue
        for part in value.split():
            words = [word.lower() for word in re.findall(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*", part)]
            words = words[:next((i for i, word in enumerate(words) if word in LAYOUT), None)]
            named = [word for word in words if word in OTHER_USE]
            if not named or words[0] in TOPICS:
                continue
            if all(word in OTHER_USE or word in PLAIN for word in words) or (name == "class" and ADVERTS.intersection(words)):
                use = max(use, APART if APART_WORDS.intersection(words) else FRAME)
            else:
                hint = True
    return use, hint and not use


class _Page:
    """Elements in page order: tag, parent, use, whether it is left out; and texts with their elements."""

    def __init__(self, source: str):
        self.tags, self.parents, self.uses = ["html"], [-1], [CONTENT]
        self.hints: set[int] = set()
        self.texts: list[tuple[int, str]] = []
        # (element, text number before which it starts a new block); also where block elements end.
        self.breaks: set[int] = set()
        self._open, self._count = [0], {"html": 1}
        at = 0
        while at < len(source):
            tag = TAG.search(source, at)
            if tag is None:
                break
            self._text(source[at:tag.start()])
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if tag[1]:
                    self._end(name)
                else:
                    self._start(name, tag[3])
                    if name in RAW:
                        close = RAW[name].search(source, at)
                        at = close.start() if close else len(source)
        self._text(source[at:])
        self.left_out = _left_out(self)

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], html.unescape(text)))

    def _pop(self) -> None:
        tag = self.tags[self._open.pop()]
        self._count[tag] -= 1
        if tag in BLOCKS:
            self.breaks.add(len(self.texts))

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and self._count.get(name):
            return
        if name in BLOCKS and self._count.get("p"):
            while self._count["p"]:
                self._pop()
        if name in ENDS:
            ended, within = ENDS[name]
            for depth in range(len(self._open) - 1, 0, -1):
                tag = self.tags[self._open[depth]]
                if tag in within:
                    break
                if tag in ended:
                    while len(self._open) > depth:
                        self._pop()
                    break
        if name in BLOCKS:
            self.breaks.add(len(self.texts))
        parent = self._open[-1]
        use = TAG_USE.get(name, CONTENT)
        if name not in ("html", "body", "main"):
            named, hint = _named_use(name, attributes)
            if hint:
                self.hints.add(len(self.tags))
            else:
                use = max(use, named)
        if name == "article" and use == APART and not self._count.get("article"):
            use = FRAME  # "comments-open" and the like
        if name == "header" and not (self._count.get("article") or self._count.get("main")):
            use = max(use, FRAME)  # an article's own header holds its title
        self.tags.append(name)
        self.parents.append(parent)
        self.uses.append(use)
        if name == "br":
            self.texts.append((parent, " "))
        if name not in VOID:
            self._open.append(len(self.tags) - 1)
            self._count[name] = self._count.get(name, 0) + 1

    def _end(self, name: str) -> None:
        if self._count.get(name) and name != "html":
            while self.tags[self._open[-1]] != name:
                self._pop()
            self._pop()


def _left_out(page: _Page) -> list[bool]:
    """Which elements hold no article text, by their own use or that of an element around them.

    Whole pages lie in one form or in a "content-sidebar-wrap".  So an element
    with most of the unlinked text stays in, and its children are judged one
    by one, if it is a form, has the page's heading or article, or leaves
    hardly any other text.
    """
    n, uses = len(page.tags), page.uses[:]
    if not any(uses):
        return [False] * n
    body = page.tags.index("body") if "body" in page.tags else 0
    titled, articles = [False] * n, [False] * n
    for i in range(n - 1, 0, -1):
        if titled[i] and uses[i] in (APART, MENU):
            uses[i] = FRAME
        if uses[i] != NEVER:
            up = page.parents[i]
            titled[up] |= titled[i] or page.tags[i] in ("main", "h1")
            articles[up] |= articles[i] or (page.tags[i] == "article" and uses[i] == CONTENT)
    own = [0] * n
    for element, text in page.texts:
        own[element] += len(text.strip())

    def unlinked(beyond: int) -> list[int]:
        """Characters in each element outside links and outside elements whose use is ``beyond`` or surer."""
        chars = own[:]
        for i in range(n - 1, 0, -1):
            if page.tags[i] != "a" and uses[i] < beyond:
                chars[page.parents[i]] += chars[i]
        return chars

    plain, chars, sure = unlinked(FRAME), unlinked(APART), APART
    if not (plain[body] or titled[body] or articles[body]):
        every = unlinked(MENU)
        if chars[body] <= OUTSIDE_PART * every[body]:  # hardly anything but comments and the like
            chars, sure = every, MENU
    outside, out = plain[body], [False] * n
    for i in range(1, n):
        out[i] = out[page.parents[i]]
        if uses[i] and not out[i]:
            out[i] = not (uses[i] < sure and 2 * chars[i] > chars[body] and (
                page.tags[i] == "form" or titled[i] or articles[i] or outside <= min(OUTSIDE_CHARS, OUTSIDE_PART * chars[i])))
            if not out[i]:  # elements with most of the text lie in each other
                outside += plain[i]
    return out


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Composite text density of every element, and the sum over its children that may be content."""
    n = len(page.tags)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    titled = [tag in HEADINGS or tag in ("article", "main") for tag in page.tags]
    for element, text in page.texts:
        chars[element] += len(text.strip())
    for i in range(n - 1, -1, -1):
        if page.tags[i] == "a":
            link_chars[i], links[i] = chars[i], links[i] + 1
        if i:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            links[up] += links[i]
            titled[up] |= titled[i]
    body = page.tags.index("body") if "body" in page.tags else 0
    linked = link_chars[body] / max(chars[body], 1)
    density, total, out = [0.0] * n, [0.0] * n, page.left_out
    for i in range(n):
        if chars[i]:
            c, lc, t, lt = chars[i], max(link_chars[i], 1), max(tags[i], 1), max(links[i], 1)
            base = math.log(c / max(c - link_chars[i], 1) * link_chars[i] + linked * c + math.e)
            density[i] = c / t * math.log(max(c / lc * t / lt, 1) + 1) / math.log(base + 1)
    for i in range(1, n):
        thin = density[i] < density[body] and (not titled[i] or 2 * link_chars[i] > chars[i])
        out[i] = out[i] or out[page.parents[i]] or (i in page.hints and thin)
        if not out[i]:
            total[page.parents[i]] += density[i]
    return density, total


def _within(page: _Page, top: int) -> list[int]:
    """An element and all those inside it that may be content."""
    inside = {top}
    for i in range(top + 1, len(page.tags)):
        if page.parents[i] in inside and not page.left_out[i]:
            inside.add(i)
    return sorted(inside)


def _article(page: _Page, density: list[float], chosen: int, body: int) -> set[int]:
    """The elements that make up the article around its densest part.

    An ancestor joins as a whole if it is clearly denser than the body or marked as an article.  Of others
    only the parts do that are as dense as the thinnest element on the path, and the headings before them.
    """
    path = [chosen]
    while path[-1] not in (0, body):
        path.append(page.parents[path[-1]])
    least = min(density[i] for i in path)
    beside: dict[int, list[int]] = {up: [] for up in path[1:]}
    for i in range(1, len(page.tags)):
        if page.parents[i] in beside and not page.left_out[i]:
            beside[page.parents[i]].append(i)
    found, marked = {chosen}, page.tags[chosen] in ("article", "main")
    for inner, up in zip(path, path[1:]):
        own = page.tags[up] in ("article", "main")
        if own or (up not in (0, body) and not marked and density[up] > 1.1 * density[body]):
            found, marked = {up}, marked or own
            continue
        next_joins = False
        for i in reversed(beside[up]):
            heading = page.tags[i] in HEADINGS
            if i == inner:  # what stands before a frame around the page is the site's heading
                next_joins = not page.uses[inner]
                continue
            next_joins = next_joins if heading else not marked and density[i] >= least and page.tags[i] in BLOCKS
            if next_joins:
                found.add(i)
    return found


def main_text(source: str | None) -> str:
    """The blocks of a page's main text, one on each line; empty if there is none."""
    if not source:
        return ""
    page = _Page(source)
    density, total = _densities(page)
    content = [i for i in range(len(page.tags)) if not page.left_out[i]]
    body = page.tags.index("body") if "body" in page.tags else 0
    articles = [i for i in content if page.tags[i] == "article" and total[i]]
    if len(articles) == 1:  # a page with one article says itself where to look
        content = _within(page, articles[0])
    # The last of equals is the innermost.
    chosen = max(content, key=lambda i: (total[i], i)) if any(total[i] for i in content) else body
    while page.tags[chosen] not in BLOCKS:
        chosen = page.parents[chosen]
    article = _article(page, density, chosen, body)
    inside = [False] * len(page.tags)
    for i in range(min(article), len(page.tags)):
        inside[i] = not page.left_out[i] and (i in article or (i > 0 and inside[page.parents[i]]))
    blocks, parts = [], []
    for number, (element, text) in enumerate(page.texts):
        if number in page.breaks:
            blocks.append("".join(parts))
            parts = []
        if inside[element]:
            parts.append(text)
    lines = (" ".join(block.split()) for block in [*blocks, "".join(parts)])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of pages (all but the source by default), and ``text``.

    text is empty for null and empty pages and for pages without main text.
    One output row per input row.  A clashing name gets an underscore.
    """
    keep = [c for c in pages.columns if c != html_col] if keep is None else keep
    result = free_name(pages.select(keep), "text")
    scan = lambda sources: {result: pa.array([main_text(s) for s in sources.to_pylist()], pa.string())}
    return map_texts(pages, html_col, scan, f"{result} string", keep)
