"""WARC derivatives: a metadata and a plain-text conversion record for every response record.

Both derivatives name the response they refer to, keep its target URI, date,
source headers and payload digest, and carry a digest of their own block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a line of text, and elements without text for readers.
BLOCKS = frozenset(
    "address article aside blockquote body br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre"
    " section table td th title tr ul".split())
HIDDEN = {name: re.compile(rf"</{name}\s*+>", re.I) for name in ("script", "style", "template", "noscript")}
TAG = re.compile(r"<(?:(/?[a-z][a-z0-9]*)|[/!?])", re.I)
SPECIAL = re.compile("[\"'>]")
LANGUAGE = re.compile(r"\blang\s*+=\s*+[\"']?([\w-]+)", re.I)
LINK = re.compile(r"\bhref\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)


class TagEnds:
    """Ends of a page's tags, a ``>`` in quotes not being one.

    Where quotes are never closed, tags share what was found out about the rest of the page, so that the page is
    read a fixed number of times, however broken it is.
    """

    def __init__(self, page: str) -> None:
        self.page, self.known, self.last = page, {}, {c: page.rfind(c) for c in "\"'>"}

    def after(self, at: int) -> int:
        """Where a tag ends that is open at ``at``: after the next ``>`` outside quotes, else after the next one; -1 if none is left."""
        start, passed, end = at, [], -1
        while at <= self.last[">"]:
            at = SPECIAL.search(self.page, at).start()
            if self.page[at] == ">":
                end = at + 1
                break
            if at in self.known:
                end = self.known[at]
                break
            passed.append(at)
            if at == self.last[self.page[at]]:
                break
            at = self.page.index(self.page[at], at + 1) + 1
        self.known.update(dict.fromkeys(passed, end))
        return end if end > 0 else self.page.find(">", start) + 1 or -1


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """The text before each tag, the tag's name (``/`` first if it closes; none for comments and hidden elements) and the tag."""
    ends, begin, at = TagEnds(page), 0, 0
    while (at := page.find("<", at)) >= 0:
        tag = TAG.match(page, at)
        if not tag:
            at += 1
            continue
        name = (tag[1] or "").lower()
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif name in HIDDEN:
            close = HIDDEN[name].search(page, at)
            name, end = "", close.end() if close else len(page)
        elif (end := ends.after(tag.end())) < 0:
            break
        yield page[begin:at], name, page[at:end]
        begin = at = end
    yield page[begin:], "", ""


def _lines(text: str) -> str:
    lines = (" ".join(line.split()) for line in unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def plain_text(html: str | None) -> str:
    """The visible text of a page: one line for each block, entities decoded, runs of white space as one space."""
    parts = []
    for text, name, _ in pieces(html or ""):
        parts += [text, "\n" if name.removeprefix("/") in BLOCKS else "" if name else " "]
    return _lines("".join(parts))


def metadata_fields(html: str | None, headers: str | None) -> str:
    """The page's title, language, source headers and links as ``application/warc-fields``."""
    title, inside, language, links = [], False, None, []
    for text, name, tag in pieces(html or ""):
        if inside:
            title.append(text)
        if name in ("title", "/title"):
            inside = name == "title" and not title
        elif name == "html" and language is None:
            language = LANGUAGE.search(tag)
        elif name == "a" and (link := LINK.search(tag)):
            links.append(" ".join(unescape(link[1] or link[2] or link[3] or "").split()))
    fields = [("title", _lines("".join(title)).replace("\n", " ")), ("language", language[1] if language else "")]
    fields += [("source-header", line.strip()) for line in (headers or "").splitlines()] + [("outlink", link) for link in links]
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value)


def _urn(*parts: Column) -> Column:
    """A record id that depends on its parts alone, so a retried task names its records alike."""
    h = F.md5(F.concat_ws("\x1f", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def digest(text: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(F.coalesce(text, F.lit("")), 256))


def responses(pages: DataFrame, captured_at: str) -> DataFrame:
    """Stored pages (``page_id``, ``url``, ``html``) as response records captured at a given time."""
    return pages.select(
        "page_id", _urn(F.lit("response"), F.col("page_id").cast("string"), F.col("url")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(captured_at).alias("warc_date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("headers"),
        digest(F.col("html")).alias("payload_digest"), F.col("html").alias("payload"),
    )


def derivatives(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    ``records`` has ``record_id``, ``target_uri``, ``warc_date``, ``headers`` (HTTP header lines), ``payload_digest``
    and ``payload`` (HTML).  The result has these but for the payload, and ``warc_type``, ``refers_to`` (the
    response's id), ``content_type``, ``block`` and ``block_digest``; columns named in ``keep`` are carried along
    and others are not read.

    A null or empty payload gives empty blocks, null headers and URIs stay null, and repeated rows give repeated records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = batch.drop(columns="payload")
            described = [metadata_fields(p, h) for p, h in zip(batch["payload"], batch["headers"], strict=True)]
            yield shared.assign(warc_type="metadata", content_type="application/warc-fields", block=described)
            yield shared.assign(warc_type="conversion", content_type="text/plain; charset=utf-8", block=[plain_text(p) for p in batch["payload"]])

    columns = records.select(*keep, F.col("record_id").alias("refers_to"), "target_uri", "warc_date", "headers", "payload_digest", "payload")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != "payload")
    made = columns.mapInPandas(run, f"{kinds}, warc_type string, content_type string, block string")
    return made.withColumn("record_id", _urn("warc_type", "refers_to")).withColumn("block_digest", digest(F.col("block")))


def serialized() -> Column:
    """A derivative record in WARC 1.1 form, ready to be written one after another into a file."""
    named = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
        "WARC-Date": "warc_date", "WARC-Block-Digest": "block_digest", "WARC-Refers-To-Payload-Digest": "payload_digest", "Content-Type": "content_type",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in named.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n"))
