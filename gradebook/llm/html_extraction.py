"""Main text of web pages, by page structure and by what pages of one host repeat.

Each page is cut into text blocks, leaving out elements that never hold the article. The words that the pages of a host
have outside their article elements are joined into one stream, whose suffixes are sorted: those that begin alike lie side
by side, which shows every passage that several pages repeat, whatever its length. Passages of at least ``RUN`` words on
at least ``MIN_PAGES`` pages are boilerplate. They are removed, and what is unique stays. A passage that only articles
repeat is a quotation, and stays too.

Pages are dealt to parts of bounded size, whatever their host, and each part is sorted on its own; the same word differs
between hosts. A passage is known by its runs of ``RUN`` words, whose pages are added up over the parts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook.llm.texts import mix, slices, stage, windows, words

RUN = 8
PAGES_AT_ONCE = 512
PART_CHARS = 1 << 24
PARTS_PER_TASK = 8
MIN_PAGES = 5

_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*)([^>=]*+>)?)")
_VALUE = re.compile(r"""[^>=]*(?:=\s*(["']?)|>|\Z)""")
_ATTRIBUTE = re.compile(r"""(?<![\w:-])([\w:-]++)\s*+=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "math"}
_NEVER = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "input"}
# End tags that HTML lets authors leave out: the tags that imply them, and the elements that shield outer ones.
_CELLS, _ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
_TABLES, _HEADINGS = {"table"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
_MAX_DEPTH = 512
_BLOCKS = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure",
           "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre",
           "search", "section", "table", "ul", "li", "dt", "dd", "center", "summary"}
_IMPLIED = {**{name: ({"p"}, _CELLS | _TABLES | {"caption", "button"}) for name in _BLOCKS},
            **{name: (_CELLS | {"caption"}, _TABLES) for name in _CELLS},
            "tr": (_CELLS | {"tr", "caption"}, _TABLES), **{name: (_CELLS | _ROWS | {"tr", "caption"}, _TABLES) for name in _ROWS},
            "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"})}
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_ITEM_SHIELDS = (_BLOCKS - {"address", "div", "p", "li", "dt", "dd"}) | _CELLS | {"button"}
_IN_HEAD = {"title", "meta", "link", "script", "style", "base", "noscript", "template", "head"}
# Words in a class, id or role that mark menus, headers, sidebars, notices, adverts and reader comments.
_UNWANTED = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner",
             "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe",
             "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "complementary", "contentinfo",
             "footer", "comment", "comments", "disqus", "replies", "respond", "share", "sharing", "social", "related",
             "recommended", "search", "pagination", "widget", "toolbar"}
# In an article a name must be made of such words and these alone: "related-posts" is a list of links, "related-work" is not.
_BESIDE = {"area", "articles", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "content", "form", "group",
           "header", "icons", "inline", "inner", "item", "items", "left", "link", "links", "list", "media", "news", "outer", "panel", "post", "posts",
           "right", "section", "signup", "slot", "stories", "thread", "title", "top", "unit", "wrap", "wrapper"}
# Outside articles such names also say whose menu or header it is.
_OWNERS = {"fixed", "global", "header", "main", "masthead", "mobile", "page", "policy", "primary", "secondary", "site", "sticky"}
_READERS = {"comment", "comments", "disqus", "replies", "respond"}
PROSE_WORDS = 8


def _words(value: str) -> set[str]:
    return set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))


def _unwanted_name(value: str, in_article: bool = True) -> bool:
    """Whether one of the names is known as a whole: "no-sidebar" is none, and the header of an article belongs to it."""
    if in_article:
        return any((found := _words(one)) & _UNWANTED and found <= _UNWANTED | _BESIDE for one in value.split())
    return any((found := _words(one)) & (_UNWANTED | {"header", "masthead"}) and found <= _UNWANTED | _BESIDE | _OWNERS
               for one in value.split())


def _may_be_prose(name: str, attributes: str) -> bool:
    """Whether an element in an article has an id that marks a menu or advert, or was made from a heading."""
    return name not in _HEADINGS | _INLINE and any(
        key.lower() == "id" and _unwanted_name("".join(values)) for key, *values, _ in _ATTRIBUTE.findall(attributes))


def _left_out(name: str, attributes: str, in_article: bool, by_name: bool = True) -> bool:
    if name in _NEVER or name == "header" and not in_article:
        return True
    if not attributes.strip() or name in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    for key, *values, hidden in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if hidden or key.lower() == "aria-hidden" and value == "true" or (
                key.lower() == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if by_name and key.lower() in ("class", "id", "role"):
            found = _words("".join(values))
            if not in_article:
                if _unwanted_name("".join(values), False):
                    return True
            elif _unwanted_name("".join(values)) and (
                    key.lower() != "id" or found & _READERS and name not in _HEADINGS | _INLINE):
                return True
    return False


class _Path(list):
    """Names of the open elements, outermost first, and how many there are of each."""

    def __init__(self) -> None:
        super().__init__()
        self.held: dict[str, int] = {}

    def push(self, name: str) -> None:
        self.append(name)
        self.held[name] = self.held.get(name, 0) + 1

    def close(self, place: int) -> None:
        """End the element at that place with all inside it."""
        while len(self) > place:
            name = self.pop()
            self.held[name] -= 1
            if not self.held[name]:
                del self.held[name]


def _cut(path: _Path, names: set[str], shields: set[str]) -> None:
    """Ends the outermost open element of these names that no shield lies over, with all inside it."""
    end = len(path)
    for place in range(len(path) - 1, -1, -1) if not names.isdisjoint(path.held) else ():
        if path[place] in names:
            end = place
        elif path[place] in shields:
            break
    path.close(end)


def _start(path: _Path, name: str) -> None:
    """Ends the open elements whose end tag may be left out before this start tag."""
    if name not in _IN_HEAD:
        _cut(path, {"head"}, set())
    if name in _ITEMS:
        _cut(path, _ITEMS[name], _ITEM_SHIELDS)
    if name in _IMPLIED:
        _cut(path, *_IMPLIED[name])


def _end(path: _Path, name: str) -> None:
    """Ends the innermost open element of that name with all inside it; an end tag without one changes nothing."""
    names = _HEADINGS if name in _HEADINGS else {name}
    shields = _TABLES if name in _CELLS | _ROWS | {"tr", "caption"} else _TABLES | _CELLS if name != "table" else set()
    for place in range(len(path) - 1, -1, -1) if not names.isdisjoint(path.held) else ():
        if path[place] in names:
            path.close(place)
            break
        if path[place] in shields or name == "li" and path[place] in ("ul", "ol"):
            break


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of every tag; comments and the like have no name.

    Elements whose content isn't text, such as scripts, are one tag.
    A quote only matters after an equals sign, and a tag that never ends takes the rest of the page, as in browsers. Every
    character is read once.
    """
    at = 0
    while found := _TAG.search(page, at):
        comment, slash, name, rest = found.groups()
        if name is None:
            mark = "-->" if comment else ">"
            end = page.find(mark, found.end())
            at = len(page) if end < 0 else end + len(mark)
            yield found.start(), at, False, "", ""
            continue
        at = found.end()
        while rest is None:
            value = _VALUE.match(page, at)
            at = value.end()
            if value[1]:
                at = page.find(value[1], at) + 1 or len(page)
            elif page[at - 1] == ">" or at == len(page):
                break
        attributes = page[found.end(3):at].removesuffix(">")
        if name.lower() in _RAW and not slash:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        yield found.start(), at, bool(slash), name.lower(), attributes


def blocks(page: str | None) -> list[tuple[int, str]]:
    """Text blocks with their level: 2 in an article element, 1 in a main element, 0 elsewhere in the body.

    Character references are decoded and white space within a block is one space. Null and empty pages have none.
    Names of elements are only hints: if a page has neither an article nor prose without the elements they speak against,
    those stay that are mostly prose. Prose are blocks of at least ``PROSE_WORDS`` words that are not mostly links.
    """
    found, prose = _read(page or "", True)
    if not prose and not any(level for level, _ in found):
        whole, prose = _read(page or "", False)
        found = whole if prose else found
    return found


def _read(page: str, by_name: bool) -> tuple[list[tuple[int, str]], bool]:
    """The blocks of a page, and whether any is prose.

    A part of an article whose id alone speaks against it stays if most of its words are prose. Without ``by_name`` this
    holds for every element that is left out for its name.
    """
    found: list[tuple[int, str]] = []
    text: list[str] = []
    at = level = 0
    path = _Path()  # Open elements; of text markup only what is left out.
    skipped = -1  # Place of the left-out one in the path.
    prose: list[int] = []  # Words of each block, negative if it isn't prose.
    doubtful: list[tuple[int, int]] = []  # Places in the path of parts to judge at their end, and their first blocks.
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            found.append((level, block))
            size = block.count(" ") + 1
            prose.append(size if size >= PROSE_WORDS and 2 * linked < size else -size)
        text.clear()
        linked = 0

    def judge(depth: int) -> None:
        while doubtful and depth <= doubtful[-1][0]:
            first = doubtful.pop()[1]
            if sum(prose[first:]) <= 0:
                del found[first:], prose[first:]

    for start, end, closes, name, attributes in _tags(page):
        if skipped < 0 and start > at:
            text.append(page[at:start])
            linked += len(text[-1].split()) if in_link else 0
        at = end
        opens = not closes
        if not name:
            continue
        if opens and name in _RAW:
            continue
        if name == "br":
            if skipped < 0:
                text.append(" ")
            continue
        inline = name in _INLINE
        if opens:
            _start(path, name)
        elif name not in ("html", "body"):
            _end(path, name)
        if len(path) <= skipped:
            skipped = -1
        if skipped >= 0:
            if opens and name not in _VOID and (name == path[skipped] or not inline and len(path) < _MAX_DEPTH):
                path.push(name)
            continue
        if name == "a":
            in_link = opens
        if not inline:
            close()
            judge(len(path))
        if opens and name not in _VOID:
            if _left_out(name, attributes, "article" in path.held, by_name):
                skipped = len(path)
                path.push(name)
            elif not inline and (len(path) < _MAX_DEPTH or name in ("article", "main") and name not in path.held):
                if _may_be_prose(name, attributes) if "article" in path.held else not by_name and _left_out(name, attributes, False):
                    doubtful.append((len(path), len(found)))
                path.push(name)
        if not inline and skipped < 0:
            level = 2 if "article" in path.held else 1 if "main" in path.held else 0
    if skipped < 0:
        text.append(page[at:])
    close()
    judge(0)
    return found, any(size > 0 for size in prose)


def runs(own: list[tuple[int, str]], host: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of these blocks' words; the same run differs between hosts."""
    data = np.frombuffer(" ".join(block for _, block in own).encode(errors="replace"), np.uint8)
    at, code = windows(words(data, np.array([0, len(data)])), RUN)
    return at, mix(code ^ np.uint64(host % (1 << 64))).view(np.int64)


def framing(own: list[tuple[int, str]], host: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The words that a page has outside article elements, as hashes of word and host, and the hash of the run that each begins, 0 if none.

    Both have a gap of one word after each stretch between articles.
    """
    word, run = [], []
    for inside, part in groupby(own, lambda block: block[0] == 2):
        if not inside:
            part = list(part)
            data = np.frombuffer(" ".join(block for _, block in part).encode(errors="replace"), np.uint8)
            code = words(data, np.array([0, len(data)])).code
            at, begun = runs(part, host)
            begins = np.zeros(len(code) + 1, np.int64)
            begins[at] = begun
            word.append(np.append(mix(code ^ np.uint64(host % (1 << 64))), np.uint64(0)))
            run.append(begins)
    return np.concatenate([np.zeros(0, np.uint64), *word]), np.concatenate([np.zeros(0, np.int64), *run])


def sorted_suffixes(code: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A suffix array by prefix doubling, and how many words each suffix shares with the one before it in the array.

    ``code`` holds the words of all texts, one after the other, and ``end`` where the text of each word ends. A suffix is
    what follows in its own text.
    """
    place, size = np.arange(len(code)), end - np.arange(len(code))
    rank = np.unique(code, return_inverse=True)[1].astype(np.int64)
    ranks = [rank]
    while 1 << len(ranks) <= size.max(initial=0):
        step = 1 << (len(ranks) - 1)
        after = np.where(size > step, rank[np.minimum(place + step, len(code) - 1)] + 1, 0)
        rank = np.unique(rank * (len(code) + 1) + after, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1], order[1:]
    shared = np.zeros(max(len(order) - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        fits = np.minimum(size[a], size[b]) >= shared + (1 << level)
        x, y = np.where(fits, a + shared, 0), np.where(fits, b + shared, 0)
        shared += (fits & (ranks[level][x] == ranks[level][y])) << level
    return order, np.concatenate([np.zeros(min(len(order), 1), np.int64), shared])


def repeated_runs(pages: list[list[tuple[int, str]]], hosts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The runs that these pages have outside their articles, and on how many pages of its host each is."""
    streams = [framing(own, host) for own, host in zip(pages, hosts, strict=True)]
    code, run = (np.concatenate([np.zeros(0, kind), *part]) for kind, part in
                 zip((np.uint64, np.int64), zip(*streams, strict=True) if streams else ((), ()), strict=True))
    page = np.repeat(np.arange(len(pages)), [len(word) for word, _ in streams])
    gaps = np.append(np.flatnonzero(code == 0), len(code))
    order, shared = sorted_suffixes(code, gaps[np.searchsorted(gaps, np.arange(len(code)))] if len(code) else code.astype(np.int64))
    # Suffixes that share a run lie side by side: a passage begins anew wherever fewer words are shared.
    passage = np.cumsum(shared < RUN)
    long = run[order] != 0
    pairs = np.unique(np.stack([passage[long], page[order][long]]), axis=1)[0]
    first = np.unique(passage[long], return_index=True)[1]
    return run[order][long][first], np.unique(pairs, return_counts=True)[1]


def main_level(own: list[tuple[int, str]]) -> int:
    """The level that holds the main text: articles, unless the main element has over twice their words beside them."""
    size = [sum(block.count(" ") + 1 for at, block in own if at == level) for level in range(3)]
    return 2 if size[2] and size[1] <= 2 * size[2] else 1 if size[1] else 0


def unique_text(own: list[tuple[int, str]], common: np.ndarray, host: int = 0) -> str:
    """The main text of a page without the runs in ``common`` that the page has outside its articles, too."""
    best = main_level(own)
    covered = np.zeros(sum(block.count(" ") + 1 for _, block in own), bool)
    if len(common):
        common = np.intersect1d(common, framing(own, host)[1])
        at, code = runs(own, host)
        for step in range(RUN):
            covered[at[np.isin(code, common)] + step] = True
    split = ((level, word) for level, block in own for word in block.split(" "))
    return " ".join(word for (level, word), gone in zip(split, covered, strict=True) if level == best and not gone)


def unique_texts(pages: list[list[tuple[int, str]]]) -> list[str]:
    """The main text of each page, if these are all pages of a host."""
    run, count = repeated_runs(pages, [0] * len(pages))
    return [unique_text(own, run[count >= MIN_PAGES]) for own in pages]


def _stored(own: list[tuple[int, str]]) -> str:
    """Blocks as lines, each behind its level. Blocks have no line ends of their own."""
    return "\n".join(f"{level}{block}" for level, block in own)


def _loaded(content: str) -> list[tuple[int, str]]:
    return [(int(line[0]), line[1:]) for line in content.split("\n")] if content else []


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Key, url, ``text`` and ``n_chars`` (characters) for every page; pages without an article have an empty text.

    Pages without a url count as one host. Every page is parsed once and its blocks are stored. Those with text outside
    articles are dealt by a hash to parts of about ``PAGES_AT_ONCE`` pages and ``PART_CHARS`` characters, and each part
    gets those common runs that its pages have. Pages that are all article need no comparison and stay where they are.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.xxhash64(host).alias("host"), F.col(page).alias("html"))
    names = ["key", "url", "host", "content"]
    schema = T.StructType([T.StructField("key", pages.schema[key].dataType), T.StructField("url", T.StringType()),
                           T.StructField("host", T.LongType()), T.StructField("content", T.StringType())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                content = pa.array([_stored(blocks(p)) for p in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:3]), content], names)

    parsed = stage(rows.mapInArrow(parse, schema), "page-blocks")
    beside = F.col("content").rlike("(^|\n)[01]")
    size = parsed.where(beside).agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("chars")).first()
    parts = max(1, -(-size["pages"] // PAGES_AT_ONCE), -(-size["chars"] // PART_CHARS))
    tasks = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts // PARTS_PER_TASK)
    framed = parsed.where(beside).withColumn("part", F.pmod(F.xxhash64("key", "url"), F.lit(parts)))

    def count(group: pa.Table) -> pa.Table:
        run, n = repeated_runs([_loaded(c) for c in group["content"].to_pylist()], group["host"].to_pylist())
        return pa.table({"part": pa.array([group["part"][0].as_py()] * len(run), pa.int64()), "run": run, "n": n})

    # Only what lies outside articles is sorted; an article leaves an empty block behind, which parts the text around it.
    outside = F.array_join(F.transform(F.split("content", "\n"), lambda line: F.when(line.startswith("2"), "2").otherwise(line)), "\n")
    frames = framed.select("part", "host", outside.alias("content")).repartition(tasks, "part")
    counted = stage(frames.groupBy("part").applyInArrow(count, "part long, run long, n long"), "page-runs")
    common = counted.groupBy("run").agg(F.sum("n").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    wanted = counted.join(common, "run", "left_semi").select("part", "run")
    result = T.StructType([T.StructField(key, pages.schema[key].dataType), T.StructField(url, T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def clean(group: pa.Table, runs: pa.Table) -> pa.Table:
        return _texts(group, runs["run"].to_numpy(), result.names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _texts(pa.Table.from_batches([batch]), np.zeros(0, np.int64), result.names).to_batches()

    compared = framed.repartition(tasks, "part").groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(clean, result)
    return compared.unionByName(parsed.where(~beside | F.col("content").isNull()).mapInArrow(whole, result))


def _texts(rows: pa.Table, common: np.ndarray, names: list[str]) -> pa.Table:
    texts = [unique_text(_loaded(c), common, h) for c, h in zip(rows["content"].to_pylist(), rows["host"].to_pylist(), strict=True)]
    return pa.table([rows["key"], rows["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names)
