"""Deriving metadata and plain-text records from WARC response records.

Each response yields a ``metadata`` record, which keeps its HTTP headers, digest and what the page
says about itself, and a ``conversion`` record with the text of the page. Both refer to the response
by its record id."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Elements whose content isn't shown. The end of <head> may be omitted, so its elements with text are listed here.
_HIDDEN = {"script", "style", "noscript", "template", "svg", "title"}
_BREAKS = {"p", "div", "br", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "tr", "table", "article", "section", "header", "footer",
           "nav", "main", "aside", "pre", "blockquote", "dd", "dt", "hr"}
# A tag's name and the rest of it. An angle bracket in a quoted value doesn't end the tag; no part is ever tried twice.
_NAME = re.compile(r"</?([a-z][^\s/>]*+)", re.I)
_REST = re.compile(r"""(?:[^>="']++|=\s*+(?:"[^"]*+"|'[^']*+')|[="'])*+""")
_CLOSE = {name: re.compile(rf"</{name}\s*>", re.I) for name in _HIDDEN}
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "content_length", "block_digest", "block"]


def read_html(page: str) -> tuple[str, str | None, str | None]:
    """The visible text of an HTML page, one line per block with entities decoded, its title and its language.

    The page is read once from start to end. A hidden element or a comment without an end hides the rest."""
    shown, title, language, at = [], None, None, 0
    while (tag := page.find("<", at)) >= 0:
        shown.append(page[at:tag].replace("\n", " "))
        named = _NAME.match(page, tag)
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            shown.append(" ")
            at = end + 3 if end >= 0 else len(page)
        elif named:
            name, end = named[1].lower(), _REST.match(page, named.end()).end()
            at = end + 1
            if name in _BREAKS:
                shown.append("\n")
            elif name == "html" and language is None and (said := _LANGUAGE.search(page, named.end(), end)):
                language = said[1]
            elif name in _HIDDEN and page[tag + 1] != "/":
                shown.append(" ")
                if name == "svg" and page[end - 1] == "/":
                    continue
                close = _CLOSE[name].search(page, at)
                if name == "title" and title is None and close:
                    title = html.unescape(" ".join(page[at:close.start()].split()))
                at = close.end() if close else len(page)
        elif page[tag + 1:tag + 2] in ("/", "!", "?"):
            end = page.find(">", tag)
            at = end + 1 if end >= 0 else len(page)
        else:
            shown.append("<")
            at = tag + 1
    shown.append(page[at:].replace("\n", " "))
    text = html.unescape("".join(shown))
    return _LINES.sub("\n", _BLANKS.sub(" ", text)).strip(), title, language


@F.arrow_udf(StructType().add("text", "string").add("title", "string").add("language", "string"))
def read_page(pages: pa.Array) -> pa.Array:
    text, title, language = zip(*map(read_html, pages.to_pylist())) if len(pages) else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in (text, title, language)], ["text", "title", "language"])


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def record_id(response_id: Column, record_type: str) -> Column:
    """An id that is always the same for one response and type of record."""
    h = F.md5(F.concat_ws("\n", response_id, F.lit(record_type)))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response, with the columns ``FIELDS``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers`` (lines as received) and
    ``payload`` (text); other columns are ignored. A NULL payload or header block counts as empty and
    gives an empty conversion. Rows that repeat a record id give records that repeat theirs. The
    digest of the response's payload and its headers go into the metadata unchanged."""
    own = responses.select(
        "record_id", "target_uri", "date", F.coalesce("http_headers", F.lit("")).alias("http_headers"),
        F.coalesce("payload", F.lit("")).alias("payload"))
    read = own.withColumn("page", read_page("payload"))

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    header_lines = F.transform(F.filter(F.split("http_headers", "\r?\n"), lambda h: h != ""),
                               lambda h: F.concat(F.lit("sourceHeader: "), h, F.lit("\r\n")))
    about = F.concat(line("sourceDigest", digest(F.col("payload"))), line("sourceLength", F.octet_length("payload").cast("string")),
                     line("title", F.col("page.title")), line("language", F.col("page.language")), F.array_join(header_lines, ""))
    derived = F.array(*[
        F.struct(F.lit(kind).alias("record_type"), record_id(F.col("record_id"), kind).alias("record_id"),
                 F.lit(content).alias("content_type"), block.alias("block"))
        for kind, content, block in (("metadata", "application/warc-fields", about),
                                     ("conversion", "text/plain; charset=utf-8", F.col("page.text")))])
    records = read.select(F.col("record_id").alias("refers_to"), "target_uri", "date", F.explode(derived).alias("r"))
    return (records.select("refers_to", "target_uri", "date", "r.*")
            .withColumns({"content_length": F.octet_length("block").cast("long"), "block_digest": digest(F.col("block"))})
            .select(*FIELDS))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC 1.1 files, one per task."""
    named = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
             "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
             "Content-Type": "content_type", "Content-Length": "content_length"}
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), F.col(v).cast("string")) for k, v in named.items()])
    (records.select(F.concat(head, F.lit("\r\n\r\n"), "block").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
