"""Write web pages as WARC archives in which a payload is stored once.

Headers alone are shuffled by payload digest to find which pages share a payload.  One of
them, that with the largest id, is written as a response; the others become revisit records
that refer to it and carry its HTTP headers but no body.  Archives are gzipped text files in
which records end with two line ends, as WARC 1.1 asks; Spark writes and commits them, so any
store that it can write to will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.llm.components import stored
from revstar.sources.storage import job_dir

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32: every 5 hexadecimal digits make 4 digits of 5 bits."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> None:
    """Write a record for each row; payloads under ``least_bytes`` bytes are always stored whole.

    Ids must be whole numbers.  A null payload is empty, a null address is left out.  A row
    with a null id, and rows that repeat the id of the page they would refer to, are stored
    as responses.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         payload.alias("payload"), payload_digest(payload).alias("digest"),
                         F.octet_length(payload).alias("bytes"))
    headers = stored(pages.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
                     .select("page_id", "digest"), "headers")
    originals = stored(headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                       .where("n > 1").select("digest", "original"), "originals")
    revisits = stored(headers.join(originals, "digest").where("page_id <> original").distinct(), "revisits")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    "bytes", F.lit(LINE * 2))
    again = F.col("original").isNotNull()
    block = F.concat("http", F.when(again, "").otherwise(F.col("payload")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    plain_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {now}"), F.concat(F.lit("WARC-Target-URI: "), plain_url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">")),
        F.when(again, f"WARC-Profile: {PROFILE}"), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    records = (pages.join(revisits, ["page_id", "digest"], "left").withColumn("http", http)
               .withColumn("block", block).select(F.concat(fields, F.lit(LINE * 2), "block")))
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def archive_records(stream) -> list[tuple]:
    """Records of one archive: id, address, payload size and digest, type, id referred to."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line ends after a record
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        block.readline()
        size = int(_fields(block)["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response":
            payload = block.read()
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest,
               fields["warc-type"], _page(fields.get("warc-refers-to", "")))


def _fields(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record.  Responses are measured and digested anew from their payload; for
    revisits both come from the headers they repeat."""
    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                records = archive_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())))
                columns = list(zip(*records)) or [()] * 6
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=[x.split()[0] for x in RECORD_SCHEMA.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark, source_dir: str) -> DataFrame:
    """Archive all pages and list the records found on reading the archives back."""
    path = f"{job_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
