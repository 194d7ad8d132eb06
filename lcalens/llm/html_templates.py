"""Extract the main text of web pages with the help of each site's page template.

Equivalence-class template deduction. Markup tags and text pieces of all pages
of a host are tokens. Tokens that occur equally often on every page have the
same occurrence vector and form a class. The large classes on most pages make up
the host's template: its tokens in page order, with those of repeated parts, such
as the entries of a menu, nested between those that stand once on a page.

Every page is aligned with its template. What fits is fixed, and the slots
between hold the page's own text. A group of text blocks, such as all that stands
directly in one ``div``, belongs to the page's text if one of its slots is
filled, so headings stay that many pages share; menus, notices and footers that
are the same everywhere hold no slot and go. Tags and labels name the slots:
those in an article element are its text, those in menus, adverts and the like aren't.

An occurrence vector is kept as a sum of page hashes, so the pages of a host of
any size are never gathered in one place.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.llm.tables import written

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # Quotes enclose a value only right after an equals sign.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code del em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that never hold article text, whatever their labels.
CHROME = frozenset("nav footer aside button select label legend dialog iframe svg head menu".split())
MAIN = frozenset(("article", "main"))
# Class, id and role names that mark what is no article text, unless it holds the page's article.
CHROME_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget contentinfo complementary "
    "ad-banner ad-container comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-menu related-posts "
    "search-form share-buttons sharing-buttons site-footer site-header site-nav social-links widget-area".split()
)
# Elements whose direct text blocks belong together.
GROUPS = frozenset("article body div main section".split())
# Marks elements that hold what readers wrote, wherever the word stands in a label.
COMMENTS = re.compile(r"(?:^|[\s-])comments?(?:$|[\s-])")
# How firmly an element is no article text: by its label, or by its tag.
BY_LABEL, BY_TAG = 1, 2
# Where text stands: in an article, in one that a label marks as no article text, or in none.
ARTICLE, LABELLED_ARTICLE, NO_ARTICLE = 2, 1, 0
# Fewest pages and tokens of a class that can belong to a template, and the least share of the host's pages.
LEAST_PAGES, LEAST_TOKENS, LEAST_SHARE = 2, 3, 0.5
# Stands for a token that every page has once.
EVERY_PAGE = 0
# Parts into which the pages of each host are dealt.
HOST_PARTS = 32


class Token(NamedTuple):
    """An opening tag, with an empty text, or a piece of text between markup."""

    tag: str
    text: str
    starts_block: bool
    chrome: int
    article: int
    # The elements around it, by number: the nearest group, the outermost form, and the outermost one labelled as comments.
    group: int
    form: int
    comments: int
    # Tag of the innermost element around it, which tells apart equal texts with different roles.
    parent: str


def _labels(attributes: str) -> str:
    return " ".join(next(filter(None, m), "") for m in LABEL.findall(attributes)).lower().replace("_", "-")


def _chrome(tag: str, labels: str, in_article: int) -> int:
    if tag in CHROME:
        return BY_TAG
    # A form around the whole page is common; one in an article is for comments and the like.
    if tag == "header" and not in_article or tag == "form" and in_article:
        return BY_LABEL
    return 0 if tag in ("body", "header") or CHROME_LABELS.isdisjoint(labels.split()) else BY_LABEL


def page_tokens(page: str | None) -> Iterator[Token]:
    """The tokens of a page in order. Elements left open end with the element around them."""
    page = page or ""
    around: list[tuple[str, tuple]] = []
    chrome = article = group = form = comments = 0
    block, at, number = True, 0, 0
    for m in [*MARKUP.finditer(page), None]:
        text = page[at: m.start() if m else len(page)]
        if text:
            yield Token("", text, block, chrome, article, group, form, comments, around[-1][0] if around else "")
            block = False
        if m is None:
            break
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        block |= tag not in INLINE
        if m[2]:
            depth = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == tag), None)
            if depth is not None:
                chrome, article, group, form, comments = around[depth][1]
                del around[depth:]
            continue
        yield Token(tag + m[4], "", block, chrome, article, group, form, comments, "")
        if tag in VOID or m[4].endswith("/"):
            continue
        around.append((tag, (chrome, article, group, form, comments)))
        number += 1
        labels = _labels(m[4])
        if tag in GROUPS:
            group = number
        if tag == "form":
            form = form or number
        if tag not in MAIN and tag != "body" and COMMENTS.search(labels):
            comments = comments or number
        if tag not in MAIN:
            chrome = max(chrome, _chrome(tag, labels, article))
        elif not chrome:
            article = article or ARTICLE
        elif chrome == BY_LABEL and article != LABELLED_ARTICLE:
            # The label may be wrong. In elements such as asides, an article is a teaser for another page.
            chrome, article = 0, LABELLED_ARTICLE


def _token_hash(token: Token) -> int:
    # Links, numbers and such differ from page to page; a tag's name and labels do not.
    name = f"<{token.tag.split()[0]} {LABEL.findall(token.tag)}" if token.tag else f"{token.parent} {' '.join(token.text.split())}"
    return xxhash.xxh64_intdigest(name) - (1 << 63)


def page_host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _page_rows(batches: Iterator[pa.RecordBatch]):
    """Per page: host, a hash of its text, one of the page itself, and how often and where first each token occurs."""
    count = pa.struct([("token", pa.int64()), ("times", pa.int64()), ("place", pa.int64())])
    for batch in batches:
        rows = []
        for url, page in zip(batch.column(0), batch.column(1)):
            url, page = url.as_py(), page.as_py() or ""
            # The page itself counts as a token too, which tells how many pages the host has.
            seen: dict[int, list[int]] = {EVERY_PAGE: [1, 0]}
            tokens = list(page_tokens(page))
            for place, token in enumerate(tokens):
                if token.tag or not token.text.isspace():
                    seen.setdefault(_token_hash(token), [0, place])[0] += 1
            counts = [{"token": t, "times": times, "place": place} for t, (times, place) in seen.items()]
            own = xxhash.xxh64_intdigest(f"{url} {page}") - (1 << 63)
            rows.append((page_host(url), xxhash.xxh64_intdigest(_main_text(tokens, [])) - (1 << 63), own, counts))
        columns = list(zip(*rows)) if rows else [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(count))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "text", "own", "tokens"])


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``template``: the tokens of its valid classes in page order, each with whether it repeats on a page.

    Pages of a host with the same main text count as one, so an article that
    stands under many addresses doesn't pass for a part of the template.
    """
    schema = "host string, text long, own long, tokens array<struct<token: long, times: long, place: long>>"
    distinct = pages.select(url_col, html_col).mapInArrow(_page_rows, schema).groupBy("host", "text").agg(F.min_by("tokens", "own").alias("tokens"))
    # 32 bits of each hash, so that sums don't overflow.
    vector = F.xxhash64("text", "t.times").bitwiseAND(F.lit((1 << 32) - 1))
    tokens = written(
        distinct.select("host", "text", F.explode("tokens").alias("t"))
        .groupBy("host", F.col("t.token").alias("token"))
        .agg(F.count("*").alias("pages"), F.sum(vector).alias("vector"), F.sum("t.place").alias("place"), F.sum("t.times").alias("times"))
        .filter(F.col("pages") >= LEAST_PAGES),
        "page-tokens",
    )
    hosts = tokens.filter(F.col("token") == EVERY_PAGE).select("host", F.col("pages").alias("host_pages"))
    classes = (
        tokens.filter(F.col("token") != EVERY_PAGE).join(hosts, "host").filter(F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
        .groupBy("host", "pages", "vector")
        .agg(F.collect_list(F.struct((F.col("place") / F.col("pages")).alias("place"), "token", (F.col("times") > F.col("pages")).alias("nested"))).alias("tokens"))
        .filter(F.size("tokens") >= LEAST_TOKENS)
    )
    ordered = F.sort_array(F.flatten(F.collect_list("tokens")))
    return classes.groupBy("host").agg(F.transform(ordered, lambda t: F.struct(t["token"], t["nested"])).alias("template"))


def fixed_places(tokens: list[Token], template: list[dict]) -> set[int]:
    """The places of tokens that belong to the template.

    Of the tokens that stand once on a page, the longest run in the template's
    order fits; others, such as a sentence that happens to equal a menu entry,
    are the page's own. Nested tokens fit wherever they repeat.
    """
    once = {t["token"]: i for i, t in enumerate(template) if not t["nested"]}
    nested = {t["token"] for t in template if t["nested"]}
    fixed: set[int] = set()
    # Longest increasing run: the least end of a run of each length, and what comes before each place.
    ends: list[int] = []
    places: list[int] = []
    before: dict[int, int | None] = {}
    for place, token in enumerate(tokens if template else []):
        if not token.tag and token.text.isspace():
            continue
        name = _token_hash(token)
        if name in nested:
            fixed.add(place)
        elif name in once:
            length = bisect_left(ends, once[name])
            before[place] = places[length - 1] if length else None
            ends[length:length + 1] = [once[name]]
            places[length:length + 1] = [place]
    at = places[-1] if places else None
    while at is not None:
        fixed.add(at)
        at = before[at]
    return fixed


def _hidden_elements(tokens: list[Token], slots: dict[int, int]) -> set[int]:
    """Forms and comments, by number, that aren't wrapped around the page's text."""
    total = sum(slots.values())
    inside: dict[int, int] = {}
    earlier: dict[int, int] = {}
    seen = 0
    for place, token in enumerate(tokens):
        for element in {token.form, token.comments} - {0}:
            earlier.setdefault(element, seen)
            inside[element] = inside.get(element, 0) + slots.get(place, 0)
        seen += slots.get(place, 0)
    forms = {t.form for t in tokens if 2 * inside.get(t.form, 0) <= total}
    # Comments follow the text that they are about; hardly anything stands before that text.
    comments = {t.comments for t in tokens if inside.get(t.comments, 0) <= 4 * earlier.get(t.comments, 0)}
    return (forms | comments) - {0}


def _blocks(tokens: list[Token], article: int, groups: set[int] | None, hidden: set[int]) -> str:
    """Blocks of text that stand in one kind of article, or in none, one per line; of ``groups`` only, if given."""
    blocks: list[str] = []
    block_open = False
    for token in tokens:
        block_open &= not token.starts_block
        if token.chrome or token.article != article or token.form in hidden or token.comments in hidden:
            continue
        if token.tag:
            if token.tag.split()[0].rstrip("/") == "br" and block_open:
                blocks[-1] += " "
        elif groups is None or token.group in groups:
            if not block_open:
                blocks.append("")
                block_open = True
            blocks[-1] += token.text
    # White space goes after character references are decoded, since they may stand for some.
    return "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def _main_text(tokens: list[Token], template: list[dict]) -> str:
    fixed = fixed_places(tokens, template)
    slots = {
        place: len(t.text) for place, t in enumerate(tokens)
        if t.text and not t.chrome and place not in fixed and not t.text.isspace()
    }
    hidden = _hidden_elements(tokens, slots)
    filled = {tokens[place].group for place in slots}
    # The longer text is the page's where an article is labelled as something else.
    return _blocks(tokens, ARTICLE, None, hidden) or max(
        _blocks(tokens, NO_ARTICLE, filled, hidden), _blocks(tokens, LABELLED_ARTICLE, None, hidden), key=len
    )


def main_text(page: str | None, template: list[dict]) -> str:
    """The article's blocks, one per line.

    If slots lie in article elements, these are the text as a whole. Otherwise
    it is made of all groups with a filled slot outside of menus, adverts and the like.
    """
    return _main_text(list(page_tokens(page)), template)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` for every page; the text of a null or empty page is empty.

    Pages without a valid address count as those of one nameless host. A host
    with a single page has no template: of what lies outside of article
    elements, only tags and labels tell what is no text there.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    # A host may hold a large share of all pages; each gets its template once for every part of its pages.
    part = F.pmod(F.xxhash64(id_col, url_col), F.lit(HOST_PARTS))
    rows = pages.select(id_col, url_col, html_col, host.alias("_host"), part.alias("_part"))
    # Written, so that pages are only moved to their templates if these are large.
    templates = written(host_templates(pages, url_col, html_col), "page-templates").select(
        F.col("host").alias("_template_host"), "template",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))).alias("_template_part"),
    )

    def extract(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = [main_text(p.as_py(), t.as_py() or []) for p, t in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    same = (F.col("_host") == F.col("_template_host")) & (F.col("_part") == F.col("_template_part"))
    joined = rows.join(templates, same, "left")
    schema = pages.select(id_col, url_col).schema.add("text", "string")
    return joined.select(id_col, url_col, html_col, "template").mapInArrow(extract, schema)
