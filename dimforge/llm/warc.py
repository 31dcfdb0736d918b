"""WARC archives of web captures, and one index of all captures in global order.

Spark's text writer makes the archives: a record is one row and the blank lines that
end it are the row separator, so archives can go to any store that Spark writes.
Of captures with equal payloads one keeps the payload and the others refer to it.

Every archive read back gives a run of index entries sorted by URL key and time. The
runs are cut into key ranges, and each range is merged on its own by a tree of losers,
which finds the next of k entries with log k comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.staging import stage
from dimforge.llm.url_filters import host_and_path

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
CAPTURES_PER_ARCHIVE = 50_000
ENTRIES_PER_RANGE = 100_000
INDEX_ORDER = ("url_key", "captured_at", "id")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's or binary value's bytes in upper-case base 32, as archives write it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    # Five hexadecimal digits hold the 20 bits of four base-32 digits.
    parts = (F.translate(F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0"), *digits) for i in range(8))
    return F.concat(*parts)


def write_archives(captures: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``captures`` (``id``, ``url``, ``captured_at``, ``payload`` text) as compressed archives to the new folder ``path``.

    Of captures with equal payloads of at least ``min_bytes``, that with the largest id
    is a response and the others are revisits of it. Captures without an id are
    responses that nothing refers to. A NULL payload is empty, a NULL address or time is left blank.
    """
    rows = captures.select("id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"),
                           "captured_at", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload")})
    shared = stage(rows.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(
        F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"), "archive-repeats")
    revisit = F.coalesce(F.col("id") < F.col("first"), F.lit(False))
    utc = F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    name = lambda i: F.concat(F.lit("<urn:capture:"), i.cast("string"), F.lit(">\r\n"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), F.coalesce(value, F.lit("")), F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))), F.lit("")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", utc), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("first"))))
        .otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(END), "block")
    joined = rows.join(shared, "digest", "left").withColumn("block", block)
    joined.select(record.alias("value")).write.option("maxRecordsPerFile", CAPTURES_PER_ARCHIVE).text(path, compression="gzip", lineSep=END)


RECORDS = pa.schema([("id", pa.int64()), ("url", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _record(head: bytes, block: bytes) -> tuple:
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].rsplit(":", 1)[1][:-1]) if name in fields else None
    http, _, payload = block.partition(END.encode())
    date = fields["WARC-Date"]
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], datetime.fromisoformat(date) if date else None, fields["WARC-Type"],
            number("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b" ", 1)[1]),
            payload if fields["WARC-Type"] == "response" else None)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from an archive cut at every blank line before a version line; a cut inside a payload is undone by its length."""
    begun = b""
    for batch in batches:
        found = []
        for part in batch["value"].to_pylist():
            part = begun + part if begun else part if part.startswith(VERSION.encode()) else VERSION.encode() + part
            head, _, rest = part.partition(END.encode())
            length = int(head.rsplit(b" ", 1)[1])
            if len(rest) < length:
                begun = part + (END + VERSION).encode()
            else:
                begun = b""
                found.append(_record(head, rest[:length]))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * len(RECORDS), RECORDS)], schema=RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that ``write_archives`` made; a revisit has the length and digest of its payload, not the payload."""
    parts = spark.read.text(path, lineSep=END + VERSION).select(F.col("value").cast("binary"))
    return parts.mapInArrow(_records, "id long, url string, captured_at timestamp, record_type string, refers_to long, "
                                      "payload_digest string, payload_bytes long, payload binary")


def merge_runs(keys: list, starts: list[int]) -> list[int]:
    """Places of ``keys`` in sorted order, where each run from one of ``starts`` to the next is sorted."""
    k, place, ends = len(starts), list(starts), [*starts[1:], len(keys)]
    losers: list[int | None] = [None] * max(k, 1)

    def before(a: int, b: int) -> bool:
        return place[a] < ends[a] and (place[b] >= ends[b] or (keys[place[a]], a) < (keys[place[b]], b))

    def play(run: int) -> None:
        """Let a run's next entry rise from its leaf; each match leaves its loser behind."""
        node = (run + k) // 2
        while node:
            if losers[node] is None:
                losers[node] = run
                return
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        play(run)
    order = []
    for _ in keys:
        first = losers[0]
        order.append(place[first])
        place[first] += 1
        play(first)
    return order


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if len(b)]
    if rows:
        table = pa.Table.from_batches(rows)
        runs = table["run"].to_pylist()
        starts = [i for i in range(len(runs)) if i == 0 or runs[i] != runs[i - 1]]
        keys = [tuple((x is not None, x) for x in key) for key in zip(*(table[c].to_pylist() for c in INDEX_ORDER))]
        yield from table.take(merge_runs(keys, starts)).drop_columns("run").combine_chunks().to_batches()


def capture_index(records: DataFrame) -> DataFrame:
    """All records but their payloads, ordered by URL key (domains reversed), time and id from the first partition to the last."""
    host, rest = host_and_path(F.col("url"))[0], F.regexp_replace("url", r"(?s)^.*?://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    entries = records.drop("payload").withColumn("url_key", key)
    runs = stage(entries.sortWithinPartitions(*INDEX_ORDER).withColumn("run", F.spark_partition_id()), "capture-runs")
    ranges = runs.count() // ENTRIES_PER_RANGE + 1
    cut = runs.repartitionByRange(ranges, *INDEX_ORDER).sortWithinPartitions("run", *INDEX_ORDER)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema)
    return cut.mapInArrow(_merged, schema)
