"""Web archives: writing pages as WARC records, indexing the captures, and reading them back.

Spark's text writer puts one record on each "line", with the two line breaks
that end a WARC record as separator, so archives come out on any file system
and a lost executor's part is written again.  The text reader splits them at
the version line that starts every record and stands nowhere else.  The index has two levels: capture lines sorted by reversed
host lie in compressed blocks, and a sparse directory holds each block's first
key, so that a lookup reads the directory, one block and one range of an
archive.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StringType

from lendkpi.llm.tables import small_side

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
#: Payloads below this many bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 3000
CAPTURE = "page_id bigint, url string, type string, digest string, payload_bytes bigint, refers_to bigint, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels reversed and joined by commas, then port, path and query; "" for null."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#:]*", "")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) into uncompressed WARC files under `folder`.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of MIN_REVISIT_BYTES or more, the one with the largest page_id is
    written as a response, and the others as revisits that refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html).cast("bigint")
    digest = F.sha1(html)
    pages = pages.select("page_id", "url", html.alias("html"), size.alias("size"), digest.alias("digest"))
    repeated = (
        pages.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("repeated"), "response")
    )
    known = pages.join(small_side(repeated), (F.col("digest") == F.col("repeated")) & (F.col("size") >= MIN_REVISIT_BYTES), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))
    # A payload that holds the start of a record is sent in base64, so that archives can be split at record starts.
    split = F.col("html").contains(VERSION.strip())
    body = F.when(revisit, "").when(split, F.base64(F.encode("html", "utf-8"))).otherwise(F.col("html"))
    block = F.concat(F.lit(HTTP), F.when(split, "Content-Encoding: base64\r\n").otherwise(""), F.lit("\r\n"), body)
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = known.select(
        F.concat(
            F.lit(VERSION),
            field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
            F.when(F.col("url").isNull(), "").otherwise(field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20"))),
            field("WARC-Date", F.lit(date)),
            field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response").cast("string"), F.lit(">")))).otherwise(""),
            field("X-Payload-Length", F.col("size").cast("string")),
            field("Content-Type", F.lit("application/http;msgtype=response")),
            field("Content-Length", F.octet_length(block).cast("string")),
            F.lit("\r\n"),
            block,
        ).alias("value")
    )
    record.write.option("lineSep", RECORD_END).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records under `folder`: the capture's fields, and its payload as bytes (null for a revisit).

    Digest and size of a response come from the payload as read, those of a
    revisit from its header.
    """
    # Every file starts with a version line, which leaves an empty piece before it.
    lines = spark.read.option("lineSep", VERSION).text(folder).where("value <> ''").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    header = F.substring_index("value", RECORD_END, 1)
    get = lambda pattern: F.regexp_extract("header", rf"(?:^|\n){pattern}\r?(?:\n|$)", 1)
    raw = F.col("value").cast("binary")
    fields = lines.withColumn("header", header).select(
        "file",
        "part",
        "row",
        F.octet_length("value").alias("line_bytes"),
        F.octet_length("header").alias("header_bytes"),
        get(r"WARC-Type: (\w+)").alias("type"),
        get(r"WARC-Record-ID: <urn:page:(-?\d*)>").try_cast("bigint").alias("page_id"),
        get(r"WARC-Target-URI: ([^\r\n]*)").alias("url"),
        get(r"WARC-Payload-Digest: sha1:(\w+)").alias("stated_digest"),
        get(r"WARC-Refers-To: <urn:page:(-?\d+)>").try_cast("bigint").alias("refers_to"),
        get(r"X-Payload-Length: (\d+)").try_cast("bigint").alias("stated_bytes"),
        get(r"Content-Length: (\d+)").try_cast("int").alias("block_bytes"),
        raw.alias("raw"),
    )
    plain, coded = len(HTTP) + 2, len(HTTP) + 2 + len("Content-Encoding: base64\r\n")
    block = F.col("header_bytes") + 4
    in_base64 = F.substring("raw", block + len(HTTP) + 1, F.lit(25)) == F.lit(b"Content-Encoding: base64\r")
    payload = F.when(
        in_base64, F.unbase64(F.substring("raw", block + coded + 1, F.col("block_bytes") - coded).cast("string"))
    ).otherwise(F.substring("raw", block + plain + 1, F.col("block_bytes") - plain))
    payload = F.when(F.col("type") == "response", payload)
    return fields.withColumn("payload", payload).select(
        "page_id",
        F.when(F.col("url") != "", F.col("url")).alias("url"),
        "type",
        F.coalesce(F.sha1("payload"), "stated_digest").alias("digest"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
        "refers_to",
        "payload",
        "file",
        "part",
        "row",
        "line_bytes",
        (F.col("header_bytes") + 4 + F.col("block_bytes")).cast("bigint").alias("length"),
    )


def captures(records: DataFrame) -> DataFrame:
    """Index fields of each record, with its place in its file in bytes."""
    small = records.drop("payload")
    before = Window.partitionBy("file").orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("line_bytes") + len(VERSION)).over(before), F.lit(0)).cast("bigint")
    return small.select(
        "page_id", "url", "type", "digest", "payload_bytes", "refers_to", "file",
        start.alias("offset"),
        (F.col("length") + len(VERSION)).alias("length"),
    )


@arrow_udf(BinaryType())
def _compress(lines: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(x.as_py().encode()) for x in lines], pa.binary())


@arrow_udf(StringType())
def _expand(blocks: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(x.as_py()).decode() for x in blocks], pa.string())


def write_index(found: DataFrame, folder: str) -> None:
    """Sort captures by URL key into compressed blocks of lines, and write blocks and their directory."""
    line = F.concat_ws(" ", url_key(F.regexp_replace("url", " ", "%20")), F.to_json(F.struct(*found.columns)))
    ordered = found.select(line.alias("line")).repartitionByRange("line").sortWithinPartitions("line")
    numbered = ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("block", F.floor(F.col("row") / BLOCK_LINES))
    blocks = numbered.groupBy("block").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    blocks.select(
        "block", F.col("lines")[0].alias("first"), _compress(F.array_join("lines", "\n")).alias("data")
    ).write.parquet(f"{folder}/blocks")
    spark = found.sparkSession
    spark.read.parquet(f"{folder}/blocks").select("first", "block").write.parquet(f"{folder}/directory")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of an index."""
    line = F.explode(F.split(_expand("data"), "\n"))
    lines = spark.read.parquet(f"{folder}/blocks").select(line.alias("line"))
    return lines.select(F.from_json(F.expr("substr(line, instr(line, ' ') + 1)"), CAPTURE).alias("c")).select("c.*")


def look_up(spark: SparkSession, folder: str, url: str) -> list[tuple[dict, bytes]]:
    """Captures of one URL and their raw records, by two binary searches and range reads."""
    import json

    key = spark.range(1).select(url_key(F.lit(url.replace(" ", "%20")))).first()[0]
    directory = spark.read.parquet(f"{folder}/directory")
    begin = directory.where(F.col("first") <= key + " ").agg(F.max("first")).first()[0] or ""
    wanted = directory.where(F.col("first").between(begin, key + " ~")).select("block")
    blocks = spark.read.parquet(f"{folder}/blocks").join(F.broadcast(wanted), "block", "left_semi").orderBy("first")
    found = []
    for row in blocks.toLocalIterator():
        lines = zlib.decompress(bytes(row.data)).decode().split("\n")
        for line in lines[bisect_left(lines, key + " ") : bisect_right(lines, key + " ~")]:
            capture = json.loads(line[len(key) + 1 :])
            found.append((capture, _read_range(spark, capture["file"], capture["offset"], capture["length"])))
    return found


def _read_range(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()
