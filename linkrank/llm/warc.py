"""WARC archives of web pages: write, normalise so that records can be read alone, read back.

Spark writes each archive as one gzip stream.  The normaliser inflates such a
stream once, writes every record as a gzip member of its own and lists the
members' offsets in an index beside the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank.session import new_run_dir

RECORDS_PER_ARCHIVE = 5_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@F.pandas_udf(StringType())
def _base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda hexadecimal: base64.b32encode(bytes.fromhex(hexadecimal)).decode())


def _record(date: str) -> Column:
    """A record's text, but for the line break that ends it."""
    html = F.when(F.col("type") == "response", F.col("html")).otherwise("")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    # a line break inside a URL would end its header
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    revisit = F.when(F.col("type") == "revisit", F.concat(
        F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\n"))).otherwise("")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "type", F.lit("\r\nWARC-Record-ID: <urn:page:"), name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri, F.lit("\r\n"), revisit,
        F.lit("WARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.octet_length(html), F.lit("\r\n\r\n"), http, html, F.lit("\r\n"))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    Of equal payloads of at least ``revisit_bytes`` bytes the one with the smallest
    page_id is a response and the others are revisits that name it; rows that
    repeat that page_id are responses too, and so are rows without one.  A null
    html is an empty payload."""
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn(
                            "sha1", F.sha1("html"))
    firsts = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    repeats = (F.octet_length("html") >= revisit_bytes) & (F.col("page_id") > F.col("first"))
    records = rows.join(firsts, "sha1").withColumn("type", F.when(repeats, "revisit").otherwise("response"))
    (records.withColumn("digest", _base32("sha1")).select(_record(date).alias("value"))
     .write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("lineSep", "\r\n")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers, block and all bytes of the next record; None at the end."""
    head = []
    while line := stream.readline():
        if line.strip() or head:
            head.append(line)
        if head and line == b"\r\n":
            break
    if not head:
        return None
    headers = dict(line.decode("utf-8").rstrip("\r\n").split(": ", 1) for line in head[1:-1])
    block = stream.read(int(headers["Content-Length"]))
    return headers, block, b"".join([*head, block, stream.read(4)])


def _open(path: str):
    """File system and path within it; Spark writes local paths with one slash."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path)


def normalise_archive(source: str, target: str) -> int:
    """Copy an archive so that every record is a gzip member, with an index of
    ``offset length record-id`` lines in ``target``.idx; returns the number of records.

    Both files appear under their names once they are complete."""
    files, read_from = _open(source)
    _, write_to = _open(target)
    part, offset, index = f"{write_to}.{uuid.uuid4().hex}", 0, []
    with files.open_input_stream(read_from, compression=None) as raw, files.open_output_stream(
            part, compression=None) as out, gzip.GzipFile(fileobj=raw) as stream:
        while record := read_record(stream):
            member = gzip.compress(record[2], 6, mtime=0)
            out.write(member)
            index.append(f"{offset} {len(member)} {record[0]['WARC-Record-ID']}\n")
            offset += len(member)
    with files.open_output_stream(f"{part}.idx", compression=None) as out:
        out.write("".join(index).encode())
    files.move(f"{part}.idx", f"{write_to}.idx")
    files.move(part, write_to)
    return len(index)


def _normalised(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                target = f"{folder}/{source.rsplit('/', 1)[1].split('.')[0]}.warc.gz"
                yield pd.DataFrame({"archive": [target], "records": [normalise_archive(source, target)]})
    return run


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Normalise all archives of one folder into another; returns archive and records."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files, path = _open(folder)
    files.create_dir(path)
    listed = found.repartition(max(1, found.count())).mapInPandas(_normalised(folder), "archive string, records bigint")
    listed.write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def page(value: str | None) -> int | None:
        return int(value[10:-1]) if value and value != "<urn:page:>" else None

    for batch in batches:
        for archive in batch["archive"]:
            files, path = _open(archive)
            rows = []
            with files.open_input_stream(f"{path}.idx", compression=None) as index:
                entries = index.read().decode().splitlines()
            with files.open_input_file(path) as stored:
                for entry in entries:
                    offset, length, _ = entry.split(" ", 2)
                    stored.seek(int(offset))
                    member = gzip.decompress(stored.read(int(length)))
                    at = member.index(b"\r\n\r\n") + 4
                    headers = dict(x.split(": ", 1) for x in member[:at - 4].decode("utf-8").split("\r\n")[1:])
                    http, _, payload = member[at:at + int(headers["Content-Length"])].partition(b"\r\n\r\n")
                    size = int(http.rsplit(b": ", 1)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response":
                        size, told = len(payload), digest
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if digest != told:
                            raise ValueError(f"{archive} at {offset}: payload differs from its digest")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                 page(headers.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives: page_id, payload_bytes,
    payload_digest (base32 SHA-1), record_type and refers_to.

    The digest of a stored payload is computed anew and has to equal the header's."""
    return archives.select("archive").mapInPandas(
        _read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to normalised archives in the shared folder and read all records back."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    write_archives(pages, f"{folder}/streams")
    archives = normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    return read_archives(archives.repartition(max(1, archives.count())))
