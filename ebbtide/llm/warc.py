"""Web archives: writing, reading and indexing WARC files.

Pages are written as WARC 1.1 records, repeated payloads as revisits of the
first.  Reading a file gives its index, sorted by URL key and time; the sorted
runs of all files are merged into one ordered history of captures.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, row_blocks, written
from ebbtide.session import new_run_folder

#: Payloads shorter than this are always written out.
LEAST_REVISIT_BYTES = 100
#: About how many bytes of records a file holds; one task reads a whole file.
FILE_BYTES = 16 << 20
ROWS_PER_MERGE = 50_000
CRLF = "\r\n"
GZIP_MARK = b"\x1f\x8b"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the right, then path and query, in
    lower case, without scheme, ``www.`` or fragment."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    labels = F.split(F.regexp_extract(rest, r"^([^/?]*)", 1), r"\.")
    return F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"), F.regexp_extract(rest, r"^[^/?]*(.*)$", 1))


def payloads(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``payload_bytes`` of every payload, and
    ``refers_to``: the smallest page id with an equal payload, for all other
    pages whose payload has at least ``LEAST_REVISIT_BYTES``."""
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload).cast("long").alias("payload_bytes")
    hashed = pages.select("page_id", F.sha2(payload, 256).alias("digest"), size)
    long_enough = hashed.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select(F.col("digest").alias("d"), "first")
    return hashed.join(first, F.col("digest") == F.col("d"), "left").select(
        *hashed.columns, F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )


def warc_record(captured: str) -> Column:
    """One record as text, without the two line breaks that end it.

    Control characters and spaces in a URL are percent-encoded, so that no
    header can be forged; a null URL has no header."""
    revisit = F.col("refers_to").isNotNull()
    target = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(captured)),
        F.coalesce(header("WARC-Target-URI", target), F.lit("")),
        F.coalesce(header("WARC-Refers-To", record_id(F.col("refers_to"))), F.lit("")),
        F.when(revisit, header("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("X-Payload-Length", F.col("payload_bytes").cast("string")),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string"))),
        F.lit(CRLF),
        F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))),
    )


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id`` unique, ``url``, ``html``) as compressed
    WARC files, each of about ``FILE_BYTES`` before compression, in the new
    folder ``path``, which may be in any file system that Spark writes.
    ``captured`` is the capture time.  Pages are shuffled once, by id, both
    for the files and to learn what they repeat."""
    stored = pages.where("page_id IS NOT NULL").select("page_id", "url", "html")
    size = stored.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    dealt = stored.repartition(row_blocks(size, FILE_BYTES), "page_id")
    records = dealt.join(payloads(stored), "page_id").select(warc_record(captured))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and content of each record of a file."""
    at, view = 0, memoryview(data)
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode("utf-8").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = head_end + 4
        end = start + int(headers["content-length"])
        if data[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} doesn't end where its length says")
        yield headers, view[start:end]
        at = end + 4


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``: ``run`` (its file),
    ``url``, ``captured``, ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  A response whose payload doesn't have
    the digest in its header is an error."""
    page_of = lambda record_id: int(record_id.removeprefix("<urn:page:").removesuffix(">")) if record_id else None

    def index(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for run, data in zip(files["path"], files["content"], strict=True):
                rows = []
                for headers, content in read_records(gzip.decompress(data) if data[:2] == GZIP_MARK else data):
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    if headers["warc-type"] == "response" and hashlib.sha256(content).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {headers['warc-record-id']} in {run}")
                    rows.append(
                        (
                            run,
                            headers.get("warc-target-uri"),
                            headers["warc-date"],
                            page_of(headers["warc-record-id"]),
                            int(headers["x-payload-length"]),
                            digest,
                            headers["warc-type"],
                            page_of(headers.get("warc-refers-to")),
                        )
                    )
                names = ["run", "url", "captured", "page_id", "payload_bytes", "payload_digest", "record_type"]
                found = pd.DataFrame(rows, columns=[*names, "refers_to"])
                yield found.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(
        index,
        "run string, url string, captured string, page_id long, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long",
    )


class LoserTree:
    """Merge of sorted runs: each inner node keeps the loser of its match, so
    the next row costs one match per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def __iter__(self) -> Iterator[tuple]:
        while self.heads and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            champion = self.winner
            self.heads[champion] = next(self.runs[champion], None)
            node = (champion + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], champion):
                    champion, self.losers[node] = self.losers[node], champion
                node //= 2
            self.winner = champion


def capture_histories(index: DataFrame, rows_per_merge: int = ROWS_PER_MERGE) -> DataFrame:
    """Merge index runs into one history: rows ordered by ``url_key``,
    ``captured`` and ``page_id`` across and within partitions.

    Each run is sorted by itself.  The key range is divided so that a task
    merges about ``rows_per_merge`` rows, also where one URL has most of the
    captures.  A null URL has an empty key and comes first."""
    keyed = index.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit("")))
    order = ["url_key", "captured", "page_id"]
    parts = row_blocks(index.count(), rows_per_merge)
    runs = keyed.repartitionByRange(parts, *order).sortWithinPartitions("run", *order)
    columns = runs.columns

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pd.concat(rows, ignore_index=True)
        table["_row"] = table.index
        sorted_runs = [list(r[[*order, "_row"]].itertuples(index=False, name=None)) for _, r in table.groupby("run")]
        yield table.iloc[[row[-1] for row in LoserTree(sorted_runs)]][columns].astype({"refers_to": "Int64"})

    return runs.mapInPandas(merge, runs.schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back, and return the history
    of captures."""
    path = new_run_folder(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages").select("page_id", "url", "html"), path)
    index = written(archive_index(spark, path), "warc-index")
    return capture_histories(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )
