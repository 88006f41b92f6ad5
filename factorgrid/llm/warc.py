"""WARC archives of web pages and their capture index.

Pages are written as WARC records by Spark's text writer: a record ends with
two line breaks, which serve as the writer's line separator, so the files are
valid archives on any file system Spark can write to.  Of pages with equal
payloads one is stored in full and the others are revisit records that refer
to it.

The index comes from reading the archives back.  Every archive gives a run of
captures sorted by URL key, time and record.  The runs are cut at common key
boundaries, and each key range is merged from its pieces of all runs by a
loser tree, so the ranges in order hold the capture history of every URL.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorgrid.session import materialize

LINE = "\r\n"
END = LINE + LINE
#: Payloads below this many bytes are always stored in full.
SMALLEST_REVISIT = 100
#: About the most that one archive holds, unless a single page is larger.
ARCHIVE_BYTES = 256 << 20
#: Pages up to this many bytes share archives, then those up to sixteen times as many, and so on.
SMALL_PAGE = 16 << 10
CAPTURE = ("url_key string, captured_at string, record_id string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to string")
FIELDS = [c.split()[0] for c in CAPTURE.split(", ")]


def name_originals(pages: DataFrame, key: str, html: str) -> DataFrame:
    """Every page with its payload's size and digest and, for a revisit, the id it refers to."""
    payload = F.coalesce(F.col(html), F.lit(""))
    narrow = pages.select(F.col(key).alias("page"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    first = (narrow.filter(F.col("n") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page").alias("original"), F.count("*").alias("times"))
             .filter("times > 1").select("digest", "original"))
    # Stored, so that Spark sees its size: a small one goes to the pages, not the pages to it.
    return materialize(narrow.join(first, "digest").filter("page != original").select("page", "original").distinct(), "revisits")


def write_archives(pages: DataFrame, path: str, captured_at: str, key: str = "page_id", url: str = "url",
                   html: str = "html", archive_bytes: int = ARCHIVE_BYTES, small_page: int = SMALL_PAGE) -> None:
    """Write one WARC record per page under ``path``.

    Spark's writer limits a file by records, so pages of similar size are written
    together, as many to a file as surely fit into ``archive_bytes``.  The pages are
    read once for each such class of sizes.

    ``captured_at`` is the crawl's time in WARC form (2024-01-31T00:00:00Z).
    A null payload is empty; a null address becomes ``urn:page:`` and the id.
    Line breaks in an address are written as %0D and %0A.  Repeated rows give a
    record each; an empty table gives archives without records.
    """
    revisits = name_originals(pages, key, html)
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.join(revisits, "page", "left")
    record = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    address = F.coalesce(F.col("url"), F.concat(F.lit("urn:page:"), F.col("page").cast("string")))
    address = F.replace(F.replace(address, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{LINE}WARC-Record-ID: "), record("page"),
        F.lit(f"{LINE}WARC-Date: {captured_at}{LINE}WARC-Target-URI: "), address,
        F.lit(f"{LINE}WARC-Payload-Digest: sha256:"), F.sha2("payload", 256),
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       f"{LINE}WARC-Refers-To: "), record("original"))).otherwise(F.lit("")),
        F.lit(f"{LINE}Content-Type: application/http;msgtype=response{LINE}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(END))
    size = lambda *texts: sum(F.coalesce(F.octet_length(t), F.lit(0)) for t in texts)
    largest = pages.agg(F.max(size(url, html))).first()[0] or 0
    above, most = -1, small_page
    while above < largest:
        alike = rows.filter(size("url", "payload").between(above + 1, most)) if largest > small_page else rows
        (alike.select(F.concat(head, block).alias("value")).write.mode("error" if above < 0 else "append").option("lineSep", END)
         .option("maxRecordsPerFile", max(archive_bytes // most, 1)).text(path))
        above, most = most, 16 * most


def url_key(url: str) -> str:
    """The address with its host reversed (``org,example)/path?query``), so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The captures of one archive, payload digests computed from the payloads."""
    at = 0
    while at < len(content):
        head_end = content.index(END.encode(), at)
        lines = content[at:head_end].decode().split(LINE)[1:]
        head = dict(line.split(": ", 1) for line in lines)
        start = head_end + len(END)
        stop = start + int(head["Content-Length"])
        http_end = content.index(END.encode(), start, stop) + len(END)
        bare = lambda name: head[name].removeprefix("<urn:page:").removesuffix(">")
        if head["WARC-Type"] == "revisit":
            http = dict(line.split(": ", 1) for line in content[start:http_end - len(END)].decode().split(LINE)[1:])
            body = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", bare("WARC-Refers-To")
        else:
            payload = memoryview(content)[http_end:stop]
            body = len(payload), hashlib.sha256(payload).hexdigest(), "response", None
        yield url_key(head["WARC-Target-URI"]), head["WARC-Date"], bare("WARC-Record-ID"), *body
        at = stop + len(END)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive under ``path`` with the archive's name as ``run``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                found = sorted(parse_archive(content.as_py()), key=lambda c: c[:3])
                columns = list(zip(*found)) or [()] * len(FIELDS)
                types = [pa.int64() if f == "payload_bytes" else pa.string() for f in FIELDS]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(found), pa.string()),
                                                  *map(pa.array, columns, types)], ["run", *FIELDS])

    return files.mapInArrow(parse, f"run string, {CAPTURE}")


class LoserTree:
    """Merges sorted sequences: every inner node remembers the loser of its match."""

    def __init__(self, runs: Sequence[Sequence[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self.play(run)

    def beats(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; a run that has ended comes last."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def play(self, run: int) -> None:
        """Send a run's head up from its leaf; it waits at the first empty node while the tree is built."""
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self.beats(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self.play(run)


def merge_runs(runs: DataFrame, rows_per_range: int = 200_000, most_ranges: int = 10_000) -> DataFrame:
    """The captures of all runs in key ranges, each in order by URL key, time and record.

    Returns the capture columns with ``key_range`` and ``place``; ordered by
    both they are the global capture history.  Range boundaries come from a
    sample of about ten keys per range; every capture is merged.
    """
    runs = materialize(runs, "capture-runs")
    total = runs.count()
    ranges = min(most_ranges, total // rows_per_range + 1)
    sampled = runs.select("url_key", "captured_at", "record_id").sample(min(1.0, 10 * ranges / max(total, 1)), seed=1)
    keys = sorted(tuple(r) for r in sampled.collect()) if ranges > 1 else []
    bounds = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[f].to_pylist() for f in FIELDS[:3]))
            found = pa.array([bisect.bisect_right(bounds, k) for k in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([found, *batch.columns], ["key_range", *batch.schema.names])

    pieces = (runs.mapInArrow(cut, f"key_range int, run string, {CAPTURE}").groupBy("key_range", "run")
              .agg(F.sort_array(F.collect_list(F.struct(*FIELDS))).alias("captures")))

    def merge(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        piece = [[tuple(c[f] for f in FIELDS) for c in run] for run in pdf["captures"]]
        merged = [row for row in LoserTree([[(c[:3], c) for c in run] for run in piece])]
        out = pd.DataFrame([c for _, c in merged], columns=FIELDS)
        out.insert(0, "place", range(len(out)))
        out.insert(0, "key_range", group[0])
        return out

    return pieces.groupBy("key_range").applyInPandas(merge, f"key_range int, place long, {CAPTURE}")
