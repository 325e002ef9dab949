"""Main text of web pages by two passes over their blocks.

The first pass judges each block by its length, the share of stop words and the share
of text inside links. Blocks too short to judge then take the label of the nearest
judged blocks. Markup decides beforehand where it can: navigation, forms, adverts,
notices and reader comments go, and where a page marks its article, only that counts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\">]++)*+)>|<[/!?a-z][^>]*>", re.S | re.I)
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table caption tr ul".split())
SPACED = frozenset("br td th noscript template svg select button object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog noscript template svg select button object".split())
#: Open elements that the start of another one ends, as their end tags are optional. Any block ends an open p.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Words in class, id or role that mark boilerplate.
MARKS = re.compile(r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])", re.I)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a an and are as at be by for from he in is it of on or that the this to was were with you not
als auch auf das dem den der des die ein eine einem einen einer für ich im in ist mit nicht sich sie und von zu
au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al como con de del el en es la las lo los no para pero por que se su un una y""".split())
SHORT, LONG_LINKS, STOPS = 70, 0.4, 0.15


def marked_boilerplate(attributes: str) -> bool:
    """Whether an element's class, id or role marks it as boilerplate."""
    return bool(MARKS.search(attributes)) and any(name.lower() in ("class", "id", "role") and MARKS.search(value) for name, value in ATTRIBUTE.findall(attributes))


def page_blocks(page: str) -> Iterator[tuple[str, float, bool]]:
    """(text, share of it inside links, whether it is in an article) of the blocks that markup doesn't rule out."""
    text: list[str] = []
    linked = dropped = articles = links = 0
    opened: list[tuple[str, bool]] = []
    counts: Counter[str] = Counter()
    outer: list[str] = []  # the open elements that are blocks

    def block() -> tuple[str, float, bool] | None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        share = linked / max(len(joined), 1)
        text.clear()
        linked = 0
        return (joined, share, articles > 0) if joined else None

    def change(tag: str, drop: bool, step: int) -> None:
        nonlocal dropped, articles, links
        counts[tag] += step
        dropped += step * drop
        articles += step * (tag in ("article", "main"))
        links += step * (tag == "a")

    def close(name: str) -> None:
        while True:
            tag, drop = opened.pop()
            change(tag, drop, -1)
            if tag in BLOCKS:
                outer.pop()
            if tag == name:
                break

    at = 0
    for token in TOKEN.finditer(page):
        if not dropped and token.start() > at:
            text.append(page[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if name in SPACED or token[1]:
            text.append(" ")
        if name in BLOCKS and (made := block()):
            yield made
        if not token[2] and name in BLOCKS:
            if outer and outer[-1] == "p":
                close("p")
            if outer and outer[-1] in ENDS.get(name, ()):
                close(outer[-1])
        if not name or name in VOID or name == "svg" and token[4].endswith("/"):
            continue
        if not token[2]:
            drop = name in BOILERPLATE or name == "header" and not articles or name not in ("html", "body", "article", "main") and marked_boilerplate(token[4])
            opened.append((name, drop))
            change(name, drop, 1)
            if name in BLOCKS:
                outer.append(name)
        elif counts[name]:
            close(name)
    if not dropped:
        text.append(page[at:])
    if made := block():
        yield made


def main_text(page: str | None) -> str:
    """The page's main text, a line per block; empty if there is none."""
    blocks = list(page_blocks(page or ""))
    marked = any(inside for *_, inside in blocks)
    if marked:
        blocks = [b for b in blocks if b[2]]
    labels: list[bool | None] = []
    for text, links, _ in blocks:
        words = text.lower().split()
        stops = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
        if links > LONG_LINKS and not (marked and len(blocks) == 1):
            labels.append(False if not marked or len(text) < SHORT else None)
        elif len(text) < SHORT:
            labels.append(None)
        elif stops >= STOPS:
            labels.append(True)
        else:
            labels.append(None)
    if not marked and True not in labels:
        # A language or a kind of text without known stop words: long blocks with few links are the text.
        labels = [True if len(text) >= SHORT and links <= LONG_LINKS else label for (text, links, _), label in zip(blocks, labels, strict=True)]
    kept, before, after = [], [], []
    for places, order in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        last = None
        for k in order:
            if labels[k] is not None:
                last = k
            places.append(last)
    after.reverse()
    for k, (text, _, _) in enumerate(blocks):
        near = [p for p in (before[k], after[k]) if p is not None]
        # The nearest judged block decides; of two as near, a good one. Without any, all blocks stay.
        if not near or max((abs(p - k) * -1, labels[p]) for p in near)[1]:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a NULL page has an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = pa.array([main_text(page.as_py()) for page in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    chosen = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return chosen.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
