"""Main text of web pages, by deducing the template that the pages of a host share.

Text blocks that nearly all pages of a host repeat at the same place in their markup are
template text: adverts, notices and the like, whatever their names. The slot of the article
is the outermost ``article`` or ``main`` element that comes once in most pages and holds
most of their text; without one it is the whole page. The article is all text in the slot
but the template's and that of menus, forms and other elements that never hold articles.

Pages are compared by hashes of their blocks, and copies of an article count as one page,
since everything in them would look like a template.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from fundlens.llm.url_filter import url_host
from fundlens.session import materialize

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# Elements that hold blocks.
CONTAINERS = frozenset("article body div html main section table td".split())
# Elements that may be the slot of the article.
SLOTS = frozenset(["article", "main"])
# Elements that never hold article text.
ASIDE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object select svg title".split()
)
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that hold the article whatever they are called.
NEVER_ASIDE = frozenset("article body html main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names of classes and ids that say the same, alone or as the first or last part of a name.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header login masthead menu modal nav navbar navigation newsletter notice popup promo related replies share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First parts of names that only tell whether the page has such a part.
NO_PART = frozenset("has hide is no not show with without".split())
# An element that ends an open one of the same list, if no container lies between.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
_CLOSES |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
_DIGITS = re.compile(r"\d+")
_NO_LETTERS = re.compile(r"[^a-z]+")
_LABEL = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Share of a host's pages that have the slot, and of their text that it holds.
MOST = 0.5
# Share of a host's pages that repeat a template block, and how many pages must do so.
NEARLY_ALL = 0.8
LEAST_PAGES = 4

Element = tuple[str, str, bool]

_PROFILE = (
    StructType()
    .add("article", LongType())
    .add(
        "tokens",
        ArrayType(StructType().add("name", "string").add("block", "long").add("depth", "integer").add("chars", "long")),
    )
)


def _aside_names(labels: list[str]) -> set[str]:
    """The listed names among an element's classes and ids, like ``sidebar`` in ``sidebar-left``."""
    found = set()
    for label in " ".join(labels).lower().split():
        parts = [part for part in _NO_LETTERS.split(label) if part]
        if parts and parts[0] not in NO_PART:
            found |= {parts[0], parts[-1]} & ASIDE_WORDS
    return found


def _walk(page: str) -> Iterator[tuple[str | None, list[Element]]]:
    """Texts with their open elements, and None where a block begins or ends.

    An open element has its name, its token and whether it lies in a part beside the article.
    The token adds class and id without digits, which often number the page.
    """
    stack: list[Element] = []
    at = 0
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            if stack and stack[-1][0] == "head" and page[at : match.start()].strip():
                stack.pop()
            yield page[at : match.start()], stack
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            yield None, stack
        elif name == "br":
            yield " ", stack
        if match["end"]:
            if any(name == opened[0] for opened in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name not in IN_HEAD and any(opened[0] == "head" for opened in stack):
            while stack.pop()[0] != "head":
                pass
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in _CLOSES.get(name, ()):
                del stack[i:]
                break
            if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "dl"):
                break
        if name in VOID or match["rest"].endswith("/"):
            continue
        labels = [a or b or c for a, b, c in _LABEL.findall(match["rest"])]
        called = set() if name in NEVER_ASIDE else _aside_names(labels)
        within = any(opened[0] in ("article", "main") for opened in stack)
        beside = name in ASIDE or bool(called)
        if within and (name == "header" or called == {"header"}):
            beside = False  # the heading of the article itself
        beside = beside or bool(stack and stack[-1][2])
        stack.append((name, _DIGITS.sub("", " ".join([name, *labels])) if labels else name, beside))
    if at < len(page):
        yield page[at:], stack


def _blocks(page: str) -> Iterator[tuple[list[Element], str]]:
    """Every block of text that may belong to the article, with the elements open at its begin.

    The page's title comes as a block too; it alone lies beside the article.
    """
    around: list[Element] = []
    parts: list[str] = []
    for text, stack in _walk(page):
        if text is None:
            if parts:
                yield around, "".join(parts)
                parts = []
        elif stack and stack[-1][2]:
            if stack[-1][0] == "title":
                yield stack[-1:], text
        elif parts:
            parts.append(text)
        elif text.strip():
            around = stack.copy()
            parts.append(text)
    if parts:
        yield around, "".join(parts)


def _hash(*texts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _block_hash(around: list[Element], text: str) -> int:
    """Hash of a block's text and place: the names of all open elements and the last one's token."""
    return _hash("/".join([element[0] for element in around]), around[-1][1] if around else "", text.strip())


@F.arrow_udf(_PROFILE)
def _page_profile(pages: pa.Array) -> pa.Array:
    """What a page tells about its host's template; null for a page without text.

    ``article`` is equal for copies of an article. The tokens are one without a name for
    each distinct block, one for each possible slot that comes once, and one with an empty
    name for the page.
    """
    rows = []
    for value in pages:
        title = longest = second = ""
        total = 0
        blocks: set[int] = set()
        slots: dict[str, list] = {}
        for around, text in _blocks(value.as_py() or ""):
            if around and around[-1][2]:
                title = title or text
                continue
            chars = len(text)
            total += chars
            if chars > len(longest):
                longest, second = text, longest
            elif chars > len(second) and text != longest:
                second = text
            blocks.add(_block_hash(around, text))
            for depth, element in enumerate(around):
                if element[0] in SLOTS:
                    entry = slots.setdefault(element[1], [None, 0, depth, 0])
                    if entry[0] is not element:
                        entry[0] = element
                        entry[1] += 1
                    entry[3] += chars
        if not total:
            rows.append(None)
            continue
        tokens = [{"name": "", "chars": total}]
        tokens += [{"name": t, "depth": d, "chars": n} for t, (_, count, d, n) in sorted(slots.items()) if count == 1]
        tokens += [{"block": block} for block in sorted(blocks)]
        rows.append({"article": _hash(title.strip(), longest.strip(), second.strip()), "tokens": tokens})
    return pa.array(rows, to_arrow_type(_PROFILE))


def _without_template(blocks: list[tuple], template: set[int]) -> list[tuple]:
    """The blocks that the template doesn't hold, and the headings it holds that introduce them.

    A site may use the same headings in all its articles. Such a heading stands after text of
    the article and right before more of it, in the same element.
    """
    own = [_block_hash(*block) not in template for block in blocks]
    kept, begun = [], False
    for i, (around, text) in enumerate(blocks):
        if not own[i] and begun and i + 1 < len(blocks) and own[i + 1] and around and around[-1][0] in HEADINGS:
            parent = around[:-1]
            own[i] = all(a is b for a, b in zip(parent, blocks[i + 1][0])) and len(blocks[i + 1][0]) > len(parent)
        if own[i]:
            begun = True
            kept.append((around, text))
    return kept


@F.arrow_udf(StringType())
def _article_text(pages: pa.Array, slots: pa.Array, templates: pa.Array) -> pa.Array:
    """The text in a page's slot, or in the whole page if the slot has none, without template blocks."""
    out = []
    for value, slot, template in zip(pages.to_pylist(), slots.to_pylist(), templates.to_pylist(), strict=True):
        found = [(around, text) for around, text in _blocks(value or "") if not (around and around[-1][2])]
        inside = [b for b in found if any(element[1] == slot for element in b[0])]
        kept = inside or found
        if template:
            kept = _without_template(kept, set(template))
        joined = (" ".join(html.unescape(text).split()) for _, text in kept)
        out.append("\n\n".join(block for block in joined if block))
    return pa.array(out, pa.string())


def host_templates(pages: DataFrame) -> DataFrame:
    """``slot`` and ``template``, the hashes of template blocks, of each ``host``, from its pages' ``html``."""
    profiles = pages.select("host", _page_profile("html").alias("p")).where("p IS NOT NULL")
    articles = profiles.groupBy("host", "p.article").agg(F.min("p.tokens").alias("tokens"))
    counted = materialize(
        articles.select("host", F.explode("tokens").alias("t"))
        .groupBy("host", "t.name", "t.block")
        .agg(F.count("*").alias("pages"), F.min("t.depth").alias("depth"), F.sum("t.chars").alias("chars"))
        .where(F.col("name").isNotNull() | (F.col("pages") >= LEAST_PAGES))
    )
    whole = counted.where("name = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    is_slot = (
        (F.col("name") != "")
        & (F.col("pages") >= MOST * F.col("all_pages"))
        & (F.col("chars") >= MOST * F.col("all_chars"))
    )
    is_template = F.col("name").isNull() & (F.col("pages") >= NEARLY_ALL * F.col("all_pages"))
    return (
        counted.join(whole, "host")
        .where(is_slot | is_template)
        .groupBy("host")
        .agg(F.min(F.when(is_slot, F.struct("depth", "name"))).alias("slot"), F.collect_list("block").alias("template"))
        .select("host", F.col("slot.name").alias("slot"), "template")
    )


# Hosts up to this count travel to the executors whole, with their few template hashes.
BROADCAST_ROWS = 500_000


def extract_articles(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of every page.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line. A null or empty page has an empty text. Pages
    without a host share a template. Repeated rows are extracted each.
    """
    named = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(page).alias("html")
    )
    templates = materialize(host_templates(named))
    if templates.count() <= BROADCAST_ROWS:
        templates = F.broadcast(templates)
    return named.join(templates, "host", "left").select(
        "page_id", "url", _article_text("html", "slot", "template").alias("text")
    )
