"""Web archives: writing captures as WARC files, reading them back, and one ordered index over all of them.

Every task writes its captures in the order of their URL key, capture time and page, so each archive is a
sorted run.  The runs are merged as in external sorting: the key space is cut into ranges, and within a
range a loser tree merges the runs, which costs one comparison per level for each capture.

A payload that several pages share is stored once, with the smallest page_id; the others become revisit
records that refer to it.  Archives are written under a temporary name and moved when complete, under a name
that a repeated task uses again, so a lost executor leaves no half-written or doubled archive in the index.
Every crawl names its archives anew: crawls may share a folder, and the records of several crawls, read back
together, merge into one history of each URL.

Defined results: a null html is an empty payload; a null URL is filed under an empty key; rows that repeat a
payload's smallest page_id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import stored

ARCHIVE_BYTES = 1_000_000_000
# Index rows that one task merges, about 20 MB.
RANGE_RECORDS = 50_000
READ_BYTES = 1 << 20
# Ids travel as text: a column with nulls would otherwise lose digits on its way to pandas.
RECORD = ("url_key string, captured_at timestamp, page_id string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to string, archive string, offset long, length long")
IDS = ["page_id", "refers_to"]


def url_key(url: Column) -> Column:
    """Host labels from the top domain down, then path and query: ``org,example)/en/1``."""
    text = F.regexp_replace(F.coalesce(url, F.lit("")), "^.*?://|#.*$", "")
    host = F.lower(F.regexp_extract(text, "^[^/?]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.regexp_extract(text, "^[^/?]*(.*)$", 1))


def with_record_types(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Payload, and for repeated payloads of at least ``min_bytes`` the page that stores it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stores = records.groupBy("digest").agg(F.min("page_id").alias("stored_by"), F.count("*").alias("uses")).where("uses > 1")
    joined = records.join(stores.drop("uses"), "digest", "left")
    revisit = (F.octet_length("payload") >= min_bytes) & F.col("stored_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_by"))
    return joined.select("page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"), "digest",
                         F.when(~revisit, F.col("payload")).alias("payload"), F.when(revisit, F.col("stored_by")).alias("refers_to"))


def record_bytes(page_id: str | None, url: str | None, captured_at: datetime, payload: bytes | None, payload_bytes: int,
                 digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a whole HTTP response, or its head alone for a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n").encode()
    block = http + (payload or b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def parse_record(record: bytes) -> tuple:
    """(captured_at, page_id, payload_bytes, payload_digest, record_type, refers_to) of one record; ids as text."""
    lines, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") or None
    captured_at = datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ")
    own = captured_at, page(head["WARC-Record-ID"])
    if head["WARC-Type"] == "revisit":
        return *own, int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", page(head["WARC-Refers-To"])
    return *own, len(payload), base32_digest(hashlib.sha1(payload).digest()), "response", None


def gzip_members(stream) -> Iterator[tuple[int, int, bytes]]:
    """(offset, compressed length, content) of each gzip member of a stream, one in memory at a time."""
    offset, waiting = 0, stream.read(READ_BYTES)
    while waiting:
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not waiting:
                raise EOFError("the archive ends within a record")
            parts.append(member.decompress(waiting))
            length += len(waiting) - len(member.unused_data)
            waiting = member.unused_data or stream.read(READ_BYTES)
        yield offset, length, b"".join(parts)
        offset += length


def write_archives(pages: DataFrame, folder: str, captured_at: datetime, min_bytes: int = 0) -> DataFrame:
    """Write all pages (page_id, url, html) as gzipped WARC files in ``folder``; returns their names.

    ``folder`` is a path or URI that every executor can write to.
    """
    ship_package()
    crawl = f"{captured_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task = TaskContext.get()
        number, out, size = 0, None, 0

        def finish() -> pd.DataFrame:
            out.close()
            name = f"captures-{crawl}-{task.partitionId():06d}-{number:04d}.warc.gz"
            files.move(draft, f"{root}/{name}")
            return pd.DataFrame({"archive": [name]})

        for frame in frames:
            for row in frame.itertuples(index=False):
                if out is None:
                    draft, size = f"{root}/.draft-{task.partitionId()}-{task.taskAttemptId()}-{number}", 0
                    out = files.open_output_stream(draft, compression=None)
                record = record_bytes(row.page_id, row.url, captured_at, row.payload, row.payload_bytes,
                                      base32_digest(bytes.fromhex(row.digest)), row.refers_to)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    number, out = number + 1, None
        if out is not None:
            yield finish()

    records = with_record_types(pages, min_bytes)
    runs = (records.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions("url_key", "page_id").drop("url_key")
            .withColumns({c: F.col(c).cast("string") for c in IDS}))
    return stored(runs.mapInPandas(write, "archive string"), "archive-names")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the named archives, digests taken from the payloads read."""
    ship_package()
    names = [field.split()[0] for field in RECORD.split(", ")][1:]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for name in (n for frame in frames for n in frame["archive"]):
            rows, urls = [], []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for offset, length, record in gzip_members(stream):
                    rows.append((*parse_record(record), name, offset, length))
                    urls.append(record.partition(b"\r\nWARC-Target-URI: ")[2].partition(b"\r\n")[0].decode())
                    if len(rows) == 10_000:
                        yield frame_of(rows, urls)
                        rows, urls = [], []
            if rows:
                yield frame_of(rows, urls)

    def frame_of(rows: list[tuple], urls: list[str]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).assign(url=urls)

    spread = archives.repartition(max(1, archives.count()))
    found = spread.mapInPandas(read, RECORD.removeprefix("url_key string, ") + ", url string")
    return found.select(url_key(F.col("url")).alias("url_key"), *names).withColumns({c: F.col(c).cast("long") for c in IDS})


class LoserTree:
    """Merge of sorted runs: each inner node keeps the loser of its match, the root's winner comes next."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        """An empty place (-1) wins while the tree is filled; a run that has ended loses."""
        if a < 0 or b < 0:
            return a < 0
        return self.heads[b] is None or self.heads[a] is not None and (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self._beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def merge_captures(records: DataFrame, range_records: int = RANGE_RECORDS) -> DataFrame:
    """``records`` in global order of URL key, capture time and page: the capture history of every URL.

    Within an archive, records lie in that order already.  A range holds about ``range_records`` index rows, whatever
    the number of records, and never payloads; a URL with more captures than that is spread over several ranges.
    """
    ship_package()

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
        if rows.empty:
            return
        page = rows["page_id"].map(lambda text: -1 if text is None else int(text)).astype("int64")
        runs = [zip(run["url_key"], run["captured_at"], page[run.index], run.index) for _, run in rows.groupby("archive", sort=True)]
        order = [position for *_, position in LoserTree([iter(run) for run in runs])]
        yield rows.iloc[order]

    kept = stored(records, "captures")
    as_text = kept.withColumns({c: F.col(c).cast("string") for c in IDS})
    ranges = max(1, math.ceil(kept.count() / range_records))
    return (as_text.repartitionByRange(ranges, "url_key", "captured_at", F.col("page_id").cast("long"), "archive", "offset")
            .sortWithinPartitions("archive", "offset")
            .mapInPandas(merge, RECORD).withColumns({c: F.col(c).cast("long") for c in IDS}))
