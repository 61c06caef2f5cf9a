"""Main text of web pages, guided by wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over the elements of a host's
pages. It is found by aligning pages one after the other: elements that only
some pages have become optional, runs of like elements become repeated groups,
and texts that differ become slots. What stays the same on all pages of a host
is template; what varies most is where articles stand. Marked-up menus,
headers, notices, adverts, forms and comments are left out in any case.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import batch_of, ddl, in_slices, stored

TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""", re.I)
DIGITS = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe object svg math canvas xmp".split())
#: Drawings and formulas; they can close themselves, and end at the latest where a block of the page begins or ends.
DRAWN = frozenset(("svg", "math"))
BLOCK_TAG = re.compile(r"</?(?:p|div|h[1-6]|[uod]l|li|table|blockquote|pre|article|section|main|body)(?=[\s/>])", re.I)
#: Elements that may hold other content to show instead; without an end tag, only the tag itself is left out.
FALLBACK = frozenset(("object", "canvas", "iframe"))
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt
                   ruby s samp small span strike strong sub sup time tt u var""".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th".split())
DROPPED = frozenset("nav footer aside form button select dialog menu head fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when one of the same group begins; any block ends a paragraph or heading.
PARAGRAPHS = HEADINGS | {"p"}
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements nested deeper count as part of the last one for the structure of a page; their text is read all the same.
DEEPEST = 100
SCOPES = frozenset("ul ol dl table tr article section main div body".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words in class and id names of elements beside the article, and words that only say where such an element stands.
_BESIDE = (r"(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|"
           r"footer|header|masthead|toolbar|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|"
           r"signup|login|search|share|sharing|social|related|recommended|comments?|commentlist|respond|replies|disqus|"
           r"pagination|pager|widget|skip|hidden)\d*")
_PLACE = (r"(?:site|main|page|post|posts|article|articles|entry|blog|top|bottom|left|right|primary|secondary|global|mobile|"
          r"area|bar|block|box|container|wrap|wrapper|inner|outer|section|list|items?|links?|buttons?|icons?|form|widgets|"
          r"content|text|message|to|js|\d+)")
DROPPED_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_BESIDE}(?:[_-]+(?:{_PLACE}|{_BESIDE}))*(?!\S)", re.I)


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as ("open", name, attributes), ("close", name, "") and ("text", text, "")."""
    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        if start < 0 or page.find(">", start) < 0:
            yield "text", page[at:], ""
            return
        if start > at:
            yield "text", page[at:start], ""
        if page.startswith("<!--", start):
            close = page.find("-->", start + 4)
            at = end if close < 0 else close + 3
            continue
        tag = TAG.match(page, start)
        if not tag:
            if page[start + 1:start + 2] in ("!", "?", "/"):
                at = page.find(">", start) + 1
            else:
                yield "text", "<", ""
                at = start + 1
            continue
        name, at = tag[2].lower(), tag.end()
        if tag[1]:
            yield "close", name, ""
        elif name in RAW:
            if name in DRAWN and tag[3].endswith("/"):
                continue
            close = re.compile(rf"</{re.escape(name)}[^>]*+>", re.I).search(page, at)
            if name in DRAWN and (block := BLOCK_TAG.search(page, at, close.start() if close else end)):
                at = block.start()
            elif close or name not in FALLBACK:
                at = close.end() if close else end
        else:
            yield "open", name, tag[3]


def is_beside(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, str]:
    """Whether an element stands beside the article, whether its class or id says so, and its name with both, digits made alike."""
    if name in DROPPED or name == "header" and not in_article:
        return True, False, name
    if not attributes.strip():
        return False, False, name
    named, suspect = [], False
    for attribute in ATTRIBUTE.finditer(attributes):
        key, value = attribute[1].lower(), attribute[2] or attribute[3] or attribute[4] or ""
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in DROPPED_ROLES:
            return True, False, name
        if key in ("class", "id"):
            suspect |= name not in ("html", "body", "main") and DROPPED_NAMES.search(value) is not None
            named.append(value)
    return False, suspect, DIGITS.sub("0", ".".join([name, *" ".join(named).split()]))


def blocks(page: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """Blocks of text in page order: path of open elements, text, and whether all of it is linked.

    Elements beside the article are left out, and so is an article's own
    header but for its headings. An element that only its class or id puts
    beside the article stays if it is a block that holds most of the page's text.
    """
    found, stack, parts = [], [], []
    suspects: list[int] = []  # open elements that their names put beside the article
    sizes: Counter[int] = Counter()
    seen = 0
    open_now: Counter[str] = Counter()
    path: tuple[str, ...] = ()
    beside = links = plain = 0

    def flush():
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((path, text, not plain, tuple(suspects)))
            sizes.update(dict.fromkeys(suspects, len(text) if plain else 0))
        parts.clear()
        plain = 0

    def leave(upto: int):
        nonlocal beside, links, path
        for name, was_beside, _, _ in stack[upto:]:
            beside -= was_beside
            links -= name == "a"
            open_now[name] -= 1
        path = stack[upto][2]
        del suspects[stack[upto][3]:]
        del stack[upto:]

    for kind, name, attributes in elements(page):
        if kind == "text":
            if not beside:
                parts.append(name)
                plain += not links and not name.isspace()
            continue
        block = name not in INLINE and name != "br"
        if block and not beside:
            flush()
        if kind == "close":
            for at in range(len(stack) - 1, -1, -1) if open_now[name] else ():
                if stack[at][0] == name:
                    leave(at)
                    break
                if not block and stack[at][0] not in INLINE:
                    break
            continue
        if name in VOID:
            parts.append(" ")
            continue
        ended = ENDED_BY.get(name, ()) or (PARAGRAPHS if block else ())
        for at in range(len(stack) - 1, -1, -1) if any(open_now[other] for other in ended) else ():
            if stack[at][0] in ended:
                leave(at)
                break
            if stack[at][0] in SCOPES:
                break
        skip, suspect, label = is_beside(name, attributes, open_now["article"] + open_now["main"] > 0)
        skip |= suspect and not block
        stack.append((name, skip, path, len(suspects)))
        if suspect and block:
            seen += 1
            suspects.append(seen)
        open_now[name] += 1
        beside += skip
        links += name == "a"
        if block and len(path) < DEEPEST:
            path = (*path, label)
    if not beside:
        flush()
    total = sum(len(text) for _, text, linked, _ in found if not linked)
    return [(path, text, linked) for path, text, linked, within in found if all(2 * sizes[one] > total for one in within)]


# A wrapper node: [element, pages, hash of its text or None if it varies, text length, linked length,
# hashes of the single texts that all its pages share, children].
ELEMENT, PAGES, TEXT, MASS, LINKED, SHARED, CHILDREN = range(7)
LONGEST = 64
#: From so many pages on, a text that all pages of a host have is no part of their articles, wherever it stands.
PROOF = 10
#: The guides of all hosts go to every task up to this size; beyond it, pages and guides are joined by a shuffle.
BROADCAST_CHARS = 16_000_000


def hash_of(text: str) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"))


def wrapper_of(page: str) -> list:
    """The wrapper of a single page, with repeated elements folded."""
    root = ["", 1, 0, 0, 0, [], []]
    for path, text, linked in blocks(page):
        node = root
        for element in path:
            if not node[CHILDREN] or node[CHILDREN][-1][ELEMENT] != element or element.split(".")[0] in LEAVES and element == path[-1]:
                node[CHILDREN].append([element, 1, 0, 0, 0, [], []])
            node = node[CHILDREN][-1]
        node[TEXT] = crc32(text.encode("utf-8", "surrogatepass"), node[TEXT] or 0)
        node[MASS] += len(text)
        node[LINKED] += len(text) * linked
        node[SHARED].append(hash_of(text))
    return folded(root)


def folded(node: list) -> list:
    """Turn runs of like children into one repeated child; a long irregular row into a group of optional ones."""
    children: list[list] = []
    for child in map(folded, node[CHILDREN]):
        if children and children[-1][ELEMENT] == child[ELEMENT]:
            children[-1] = merged(children[-1], child, same_page=True)
        else:
            children.append(child)
    if len(children) > LONGEST:
        group: dict[str, list] = {}
        for child in children:
            known = group.get(child[ELEMENT])
            group[child[ELEMENT]] = merged(known, child, same_page=True) if known else child
        children = list(group.values())
    return [*node[:CHILDREN], children]


def merged(one: list, other: list, same_page: bool = False) -> list:
    """Align two wrappers of the same element: texts that differ become a slot, unmatched children optional.

    An optional child is one found on fewer pages than its parent.
    """
    first, second = one[CHILDREN], other[CHILDREN]
    names, others = [child[ELEMENT] for child in first], [child[ELEMENT] for child in second]
    if names == others:
        children = [merged(a, b, same_page) for a, b in zip(first, second)]
    else:
        children = []
        for kind, a, b, c, d in SequenceMatcher(None, names, others, autojunk=False).get_opcodes():
            children += ([merged(x, y, same_page) for x, y in zip(first[a:b], second[c:d])]
                         if kind == "equal" else first[a:b] + second[c:d])
    if not same_page:
        shared = set(one[SHARED]) & set(other[SHARED])
    elif one[PAGES] == other[PAGES]:
        shared = {*one[SHARED], *other[SHARED]}
    else:
        shared = max(one, other, key=lambda node: node[PAGES])[SHARED]
    node = [one[ELEMENT], max(one[PAGES], other[PAGES]) if same_page else one[PAGES] + other[PAGES],
            one[TEXT] if one[TEXT] == other[TEXT] else None, one[MASS] + other[MASS], one[LINKED] + other[LINKED],
            sorted(shared), children]
    return folded(node) if len(children) > LONGEST else node


def reading_guide(wrapper: list) -> tuple[str, list[str]]:
    """Where a host's articles stand, and its template: paths whose text is the same on all of its pages,
    and from PROOF pages on also single texts that all of them have at a path, as path and hash.

    Nothing counts as template on fewer than three pages, nor if no text varies.
    """
    slots: dict[str, int] = {}
    fixed: dict[str, bool] = {}
    repeated: set[str] = set()

    def walk(node: list, path: str) -> int:
        own = node[MASS] - node[LINKED] if node[TEXT] is None else 0
        if node[MASS]:
            constant = node[TEXT] is not None and node[PAGES] == wrapper[PAGES]
            fixed[path] = fixed.get(path, True) and constant
            if node[PAGES] == wrapper[PAGES] >= PROOF:
                repeated.update(f"{path} {text}" for text in node[SHARED])
        total = own + sum(walk(child, f"{path}/{child[ELEMENT]}") for child in node[CHILDREN])
        slots[path] = slots.get(path, 0) + total
        return total

    total = walk(wrapper, "")
    if not total:
        return "", []
    main = ""
    while True:
        inner = [path for path in slots if path.rpartition("/")[0] == main and path != main
                 and path.rpartition("/")[2].split(".")[0] not in LEAVES and slots[path] >= 0.8 * total]
        if not inner:
            break
        main = inner[0]
    return main, sorted({*repeated, *(path for path, same in fixed.items() if same)}) if wrapper[PAGES] >= 3 else []


def main_text(page: str | None, main: str | None = None, template: list[str] | None = None) -> str:
    """The article's blocks joined by blank lines; empty for a null page.

    Texts that stand on all pages of the host are left out everywhere. Of the
    rest, the article is what ``main`` or ``article`` elements hold; on pages
    without them it is all text but links and what fills a path alike on all
    pages. Headings and paragraphs that are a link as a whole stay where the
    host's articles stand.
    """
    same = set(template or ())
    found = [(path, "/" + "/".join(path), text, linked) for path, text, linked in blocks(page or "")]
    if same:
        found = [block for block in found if f"{block[1]} {hash_of(block[2])}" not in same]
    for name in ("main", "article"):
        inside = [text for path, _, text, _ in found if any(element.split(".")[0] == name for element in path)]
        if inside:
            return "\n\n".join(inside)
    kept = []
    for path, place, text, linked in found:
        inside = not main or place == main or place.startswith(main + "/")
        told = inside and bool(path) and path[-1].split(".")[0] in PARAGRAPHS
        if place not in same and (told or not linked):
            kept.append(text)
    return "\n\n".join(kept)


def infer_wrappers(pages: DataFrame, hosts_at_once: int = 10_000) -> DataFrame:
    """Columns host, main and template for every host, from columns host and html.

    Pages are aligned inside each task first, so a host with many pages sends
    one small wrapper per task; these are aligned in two further steps.
    """
    partial = {"host": "string", "wrapper": "string"}

    def align(parse):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, list] = {}
            for batch in batches:
                for host, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    wrapper = parse(value)
                    known[host] = merged(known[host], wrapper) if host in known else wrapper
                    if len(known) > hosts_at_once:
                        yield batch_of([(host, json.dumps(wrapper)) for host, wrapper in known.items()], partial)
                        known = {}
            yield from in_slices(((host, json.dumps(wrapper)) for host, wrapper in known.items()), partial)
        return run

    def guide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of([(host, *reading_guide(json.loads(wrapper))) for host, wrapper in
                            zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())],
                           {"host": "string", "main": "string", "template": "array<string>"})

    wrappers = (pages.where("host is not null and html is not null").select("host", "html")
                .mapInArrow(align(wrapper_of), ddl(partial))
                .withColumn("part", F.spark_partition_id() % 64))
    for keys in (["host", "part"], ["host"]):
        wrappers = (wrappers.repartition(*keys).sortWithinPartitions("host", "wrapper").select("host", "wrapper")
                    .mapInArrow(align(json.loads), ddl(partial)))
    return wrappers.mapInArrow(guide, "host string, main string, template array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text (empty if there is none).

    Null html gives an empty text; pages without a host are read on their own.
    Repeated rows each have a row, and an empty table gives an empty result.
    Columns other than page_id, url and html are ignored.
    """
    hosted = pages.select("page_id", "url", F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1).alias("host"), "html")
    hosted = hosted.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    guides = stored(infer_wrappers(hosted), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            yield batch_of([(page_id, url, main_text(page, main, template))
                            for page_id, url, page, main, template in zip(*columns)],
                           {"page_id": "bigint", "url": "string", "text": "string"})

    # by their measured size, as the small file of the guides says little about it
    size = guides.agg(F.sum(F.length(F.concat_ws("", "main", "template")) + 100)).first()[0] or 0
    way = "broadcast" if size <= BROADCAST_CHARS else "merge"
    return (hosted.join(guides.hint(way), "host", "left").select("page_id", "url", "html", "main", "template")
            .mapInArrow(extract, "page_id bigint, url string, text string"))
