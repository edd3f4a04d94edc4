"""Main text of web pages by a maximum-scoring run of words and tags.

Words score above zero where content stands and tags below, so the article is
the contiguous run with the greatest sum, found in one scan.  The weights are log
odds counted on pages that mark their content with an article or main element.
All pages are then scored by those weights alone, as a mark can also stand on a
teaser.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import map_texts

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|$)|<[!?][^>]*(?:>|$)|[^<]+|<", re.S)
#: Elements whose content is never text of the page.
SKIPPED = "title script style template noscript svg math head iframe object select textarea canvas video audio".split()
#: Where each of them ends: what stands before its closing tag need not be HTML.
CLOSING = {name: re.compile(rf"</{name}(?![\w:-])[^>]*(?:>|$)", re.I) for name in SKIPPED}
#: Elements that hold no part of an article.
ASIDE = "nav footer aside form button dialog menu".split()
MARKED = "article main".split()
#: Elements whose first one on a page is likely to stand in or around its article.
HEADS = ["h1", *MARKED]
#: Elements that do not interrupt a line of text.
INLINE = ("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
          "sub sup time tt u var wbr img").split()
VOID = "area base br col embed hr img input link meta source track wbr".split()
#: Elements that an unclosed start tag does not keep open beyond the next block.
LOOSE = "p b i em strong br h1 h2 h3 h4 h5 h6".split()
CONTEXTS = "li td th dt dd blockquote pre figure table section div".split()
#: Words in a class, id or role that name what surrounds an article, at the end of the name or before words of layout.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|sidebar|side-bar|footer|masthead|breadcrumbs?|"
    r"comments?|respond|replies|disqus|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"widget|pagination|complementary|contentinfo|navigation)"
    r"(?:[_-]?(?:\d+|area|bar|block|body|bottom|box|container|content|form|header|inner|item|left|links?|list|main|right|section|slot|"
    r"text|thread|title|top|unit|wrap|wrapper))*(?:$|\s)", re.I)
#: Words that also name parts of an article, as do those above before other words: their elements go if they hold mostly links.
PERHAPS = re.compile(
    r"(?:^|[\s_-])(?:share|sharing|social|related|recommended|search|ads?|banner|sponsor\w*|promo\w*|nav|menu|sidebar|footer|comments?|"
    r"cookies?|notice|alert|newsletter|subscribe|widget)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Weights of what the marked pages do not show.
UNSEEN_WORD, UNSEEN_TAG, LEAST_TAG, MOST = 2.0, -0.5, -0.1, 4.0
#: Log odds from which a name that marked pages use tells by itself whether an element surrounds articles.
TELLING = 2.0
#: Names on fewer than this share of the pages teach nothing, so their number does not grow with the pages.
LEAST_SHARE = 0.01


def surrounds(names: list[str], weights: dict[str, float]) -> bool | None:
    """Whether an element with these names surrounds articles; None if its text must tell.

    Names that say so are believed; others by the weights learned from marked pages.
    """
    said = " ".join(names)
    if AROUND.search(said):
        return True
    learned = min((weights.get(f"name {n}", 0.0) for n in names), default=0.0)
    if learned <= -TELLING:
        return True
    known = any(weights.get(f"name {n}", 0.0) >= TELLING for n in names)
    return None if PERHAPS.search(said) and not known else False


def page_tokens(page: str, weights: dict[str, float], names_held: Counter | None = None) -> Iterator[tuple[str, str, str | None]]:
    """``kind, place, text`` for every tag, break and piece of text in page order.

    ``kind`` is the tag's name or ``word``; ``place`` says whether a piece is in a
    marked element (``in``), beside one (``out``) or on a page without (``none``).
    What only surrounds an article comes with the kind ``around``, or ``around link``.
    ``names_held``, if given, counts words by the names of the elements around them and
    by whether they are in a marked element.
    """
    marked = re.search(r"<(?:article|main)\b", page, re.I)
    open_: list[tuple[str, tuple[int, ...], list[str]]] = []
    #: Numbers of the open elements that may surround an article; negative if they cannot hold one.
    around: tuple[int, ...] = ()
    pieces, words, links, heads, unsure = [], Counter(), Counter(), {}, set()
    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        end, name, rest = token[1], (token[2] or "").lower(), token[3] or ""
        inside = any(n in MARKED for n, *_ in open_)
        place = "none" if not marked else "in" if inside else "out"
        if name:
            before = around
            if name in SKIPPED and not end:
                if not rest.endswith("/"):
                    closing = CLOSING[name].search(page, at)
                    at = closing.end() if closing else len(page)
                continue
            if end:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == name:
                        around = open_[i][1]
                        del open_[i:]
                        break
            elif name not in VOID and name not in LOOSE and not rest.endswith("/"):
                names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower().split()
                never = (name in ASIDE and name != "form") or (name == "header" and not inside) or bool(HIDDEN.search(rest))
                open_.append((name, around, names))
                about = name == "form" or (surrounds(names, weights) if names and name not in ("html", "body", *MARKED) else False)
                if never or about is not False:
                    around += (-len(pieces) - 1 if never else len(pieces) + 1,)
                if not never and about is None:
                    unsure.add(around[-1])
            if name in HEADS and not end:
                heads.setdefault(name, around)
            pieces.append((name, place, None, max(before, around, key=len)))
        elif token[0][:1] != "<" or token[0] == "<":
            link, n_words = any(n == "a" for n, *_ in open_), len(token[0].split())
            (links if link else words)[around] += n_words
            if names_held is not None and n_words:
                for said in {x for *_, names in open_ for x in names}:
                    names_held[f"name {said}", inside] += n_words
            kind = "link" if link else next((n for n, *_ in reversed(open_) if n in CONTEXTS), "text")
            pieces.append((f"word {kind}", place, token[0], around))
    prose = {x for x in unsure if sum(n for k, n in words.items() if x in k) > sum(n for k, n in links.items() if x in k)}
    wrap = wrappers(words, list(heads.values()), prose)
    for kind, place, text, around in pieces:
        yield (kind, place, text) if wrap.issuperset(around) else ("around link" if kind == "word link" else "around", place, text or "")


def wrappers(words: Counter, heads: list[tuple[int, ...]], found: set[int]) -> set[int]:
    """Elements that look like an article's surroundings but hold the article itself.

    ``words`` counts words by the elements around them, and ``heads`` has those
    around the first heading and marks.  An element with a head wraps the article if
    it has more words than stand free of all such elements; one without, if it has
    most of the page's words and ten times as many.  Those in ``found`` count as such
    from the start.
    """
    found = set(found)
    while True:
        held: Counter = Counter()
        for around, n in words.items():
            held[next((x for x in around if x not in found), 0)] += n
        free = held.pop(0, 0)
        more = [x for x, n in held.items() if x > 0 and (
            n > free and any(x in head for head in heads) or n > 10 * free and 2 * n > words.total())]
        if not more:
            return found
        found.add(max(more, key=held.get))


def count_features(page: str, weights: dict[str, float]) -> tuple[Counter, Counter]:
    """Words and tags of a marked page by kind, and words by the names around them, each with whether they are content.

    Marks that hold fewer words than stand beside them are teasers and teach nothing.
    """
    found: Counter = Counter()
    names: Counter = Counter()
    for kind, place, text in page_tokens(page, weights, names):
        if kind == "around link":  # menus show what links are
            kind = "word link"
        if place != "none" and kind != "around":
            known = kind if " " in kind or kind in INLINE + CONTEXTS + LOOSE + ["ul", "ol"] else "other"
            found[known, place == "in"] += len(text.split()) if text else 1
    inside, beside = (sum(n for (kind, c), n in found.items() if c == content and " " in kind and kind != "word link") for content in (True, False))
    return (found, names) if inside >= beside else (Counter(), Counter())


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Log odds of being content, by kind of word or tag and by name, over all marked pages.

    Names are learned first, as words in what surrounds an article don't show how
    its own words stand.  There are as many rows to collect as kinds and common
    names, whatever the number of pages.
    """
    names = _log_odds(pages, {}, 1, LEAST_SHARE * pages.count())
    kinds = _log_odds(pages, names, 0, 0)
    return names | {k: max(-MOST, min(MOST if " " in k else LEAST_TAG, v)) for k, v in kinds.items()}


def _log_odds(pages: DataFrame, weights: dict[str, float], which: int, least: float) -> dict[str, float]:
    """Log odds of one of the two counts of ``count_features``, for what at least ``least`` pages hold."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        inside, total, on = Counter(), Counter(), Counter()
        for page in batch.column(0).to_pylist():
            found = count_features(page or "", weights)[which]
            for (kind, content), n in found.items():
                inside[kind] += n * content
                total[kind] += n
            on.update({kind for kind, _ in found})
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), *(pa.array([c[k] for k in total], pa.int64()) for c in (inside, total, on))],
                                         ["kind", "inside", "n", "pages"])

    counts = map_texts(pages, ["html"], "kind string, inside long, n long, pages long", rows).groupBy("kind").agg(
        F.sum("inside").alias("inside"), F.sum("n").alias("n"), F.sum("pages").alias("pages")).where(F.col("pages") >= least)
    return {r.kind: math.log((r.inside + 1) / (r.n - r.inside + 1)) for r in counts.collect()}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest sum; an empty one if no sum is above zero."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best run, blocks joined by one space; empty if nothing scores above zero."""
    pieces: list[tuple[float, str]] = []
    for kind, _, text in page_tokens(page or "", weights):
        if text is None:
            pieces.append((weights.get(kind, weights.get("other", UNSEEN_TAG)), "" if kind in INLINE else " "))
        elif kind.startswith("around"):
            pieces.append((0.0, " "))
        else:
            text = html.unescape(text)
            pieces.append((weights.get(kind, UNSEEN_WORD) * len(text.split()), text))
    span = best_run([score for score, _ in pieces])
    return " ".join("".join(text for _, text in pieces[slice(*span)]).split())


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; null and empty pages have no text."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(page, weights) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_texts(pages, ["page_id", "url", "html"], "page_id long, url string, text string", rows)
