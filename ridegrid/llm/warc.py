"""Web archives (WARC) written from a table of pages and read back by Spark.

``write_archive`` writes one record per page with Spark's text writer: a record
ends with two line ends, which is the separator it writes between rows. A page
whose payload another page already holds becomes a ``revisit`` record without
payload.

``read_archive`` reads archives of any size in splits. The same separator cuts a
file into chunks, and their lengths give every chunk its offset. Wherever a
chunk starts with the magic ``WARC/1.``, a record may start; its length names the
offset of its successor. But a payload may quote an archive. So the candidates
form chains, and pointer jumping from the start of each file, with jumps that
double, keeps only the records that the chain reaches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stage

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 1000   # shorter payloads are stored again
RECORDS_PER_FILE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("file string, start long, record_id string, record_type string, uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload string")


def _lines(*lines: Column) -> Column:
    """Header lines; null ones are left out."""
    return F.concat_ws("\r\n", *lines)


def _field(name: str, value: Column) -> Column:
    """A header line; line ends in its value are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), clean)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_revisit_bytes: int = LEAST_REVISIT_BYTES, compression: str = "gzip") -> None:
    """Write every row of ``pages`` as a record below the new folder ``path``.

    The payload is the UTF-8 text of ``html_col``, empty if null. Of rows with
    equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest id is a response and the others refer to it; rows that share this id
    are all responses. A file holds ``RECORDS_PER_FILE`` records at most; compressed
    (``none`` leaves that out) it is read by one task. A null id is written as an empty one and never referred
    to. Other columns are not written; an empty table gives an empty archive.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    plain = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         body.alias("body"), F.octet_length(body).alias("bytes"),
                         F.sha1(body.cast("binary")).alias("digest"))
    copies = (plain.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"))
    copies = stage(copies, "copied-payloads")  # its size is known now, so a small one is sent to the pages
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(_lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                           _field("Content-Length", F.col("bytes"))), F.lit(END))
    block = F.concat("http", F.when(F.col("again"), F.lit("")).otherwise(F.col("body")))
    urn = "<urn:page:{}>"
    head = _lines(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.format_string(urn.format("%s"), F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("again"), F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(F.col("again"), _field("WARC-Refers-To", F.format_string(urn.format("%d"), "first"))),
        F.lit("Content-Type: application/http; msgtype=response"), _field("Content-Length", F.octet_length("block")))
    records = (plain.join(copies, "digest", "left").withColumn("again", again).withColumn("http", http)
               .withColumn("block", block).select(F.concat(head, F.lit(END), "block")))
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression=compression)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, value): what lies between separators, and the byte offset where it starts.

    Tasks add up lengths within their split; small totals tell where each split starts.
    """
    read = spark.read.option("lineSep", END).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    size = (F.octet_length("value") + len(END)).cast("long")

    def place(batches):
        split, end = None, 0
        for pdf in batches:
            begins = []
            for key, step in zip(zip(pdf["file"], pdf["split"]), pdf["size"]):
                if key != split:
                    split, end = key, 0
                begins.append(end)
                end += step
            yield pdf.drop(columns="size").assign(within=pd.Series(begins, dtype="int64"))

    placed = read.withColumn("size", size).mapInPandas(place, "value string, file string, split long, within long")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stage(read.groupBy("file", "split").agg(F.sum(size).alias("total")).select(
        "file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")), "archive-splits")
    return placed.join(splits, ["file", "split"]).select("file", (F.col("before") + F.col("within")).alias("at"), "value")


def reached(links: DataFrame) -> DataFrame:
    """The links (file, start, next) that the chain from offset 0 of their file reaches.

    After k rounds, the first 2**k links of every chain are known and ``jumps``
    leads 2**k links ahead.
    """
    starts = links.select("file", F.col("start").alias("next"))
    jumps = stage(links.select("file", "start", "next").join(starts, ["file", "next"], "left_semi"), "jumps")
    new = links.where("start = 0").select("file", "start")
    found = [new]
    while not new.isEmpty():
        known = found[0]
        for part in found[1:]:
            known = known.unionByName(part)
        new = stage(known.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start")), "reached")
        found.append(new)
        second = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = stage(jumps.join(second, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "jumps")
    return links.join(known.unionByName(new) if len(found) > 1 else new, ["file", "start"], "left_semi")


def _value(head: Column, name: str) -> Column:
    """A header's value, or null."""
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all archives below ``path``, with the
    columns of ``RECORD``: a revisit has no payload, but the size and digest of
    the payload it stands for. ``start`` is the record's offset in its file. What
    looks like a record inside a payload is part of that payload.
    """
    chunks = _chunks(spark, path)
    # a payload that ends with a line end leaves it in front of the next record
    skipped = F.when(F.startswith("value", F.lit("\r\n")), 2).otherwise(0)
    links = stage(chunks.where(F.col("value").rlike(r"^(\r\n)?WARC/1\.")).select(
        "file", "at", (F.col("at") + skipped).alias("start"),
        _value(F.col("value"), "Content-Length").try_cast("long").alias("length"),
        (F.col("at") + F.octet_length("value") + len(END)).alias("block")).where("length >= 0").select(
        "file", "at", "start", "length", (F.col("block") + F.col("length") + len(END)).alias("next")), "record-links")
    # records are put in line with the chunks, each in front of its own, so texts are dealt out once
    records = reached(links).select("file", "at", "start", "length", F.lit(None).cast("string").alias("value"))
    nothing = F.lit(None).cast("long")
    both = records.unionByName(chunks.withColumn("start", nothing).withColumn("length", nothing))
    in_order = Window.partitionBy("file").orderBy("at", F.col("value").isNotNull())
    owned = both.select("file", "at", "value", *[F.last(c, True).over(in_order).alias(c) for c in ("start", "length")])
    parts = owned.where("value IS NOT NULL").groupBy("file", "start").agg(
        F.first("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("chunks")).select(
        "file", "start", "length", F.col("chunks")[0]["value"].alias("head"), F.array_join(F.transform(
            F.slice("chunks", 2, F.size("chunks")), lambda c: c["value"]), END).alias("rest"))
    # line ends that went with a separator or the next record are put back before the block is cut to its length
    block = F.expr(f"substring(CAST(concat(rest, '{END}\r\n') AS BINARY), 1, CAST(length AS INT))").cast("string")
    http_end = F.instr("block", END)
    http = F.expr("substring(block, 1, http_end - 1)")
    urn = r"<urn:page:(\d+)>"
    refers = F.regexp_extract(_value(F.col("head"), "WARC-Refers-To"), urn, 1)
    return parts.where("start IS NOT NULL").withColumn("block", block).withColumn("http_end", http_end).select(
        "file", "start", _value(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _value(F.col("head"), "WARC-Type").alias("record_type"), _value(F.col("head"), "WARC-Target-URI").alias("uri"),
        refers.alias("refers_to"), _value(http, "Content-Length").cast("long").alias("payload_bytes"),
        F.regexp_extract(_value(F.col("head"), "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("payload_digest"),
        F.when(_value(F.col("head"), "WARC-Type") == "response",
               F.expr(f"substring(block, http_end + {len(END)})")).alias("payload"))
