"""Web archives: writing WARC files and auditing replicas with hash trees.

Every record of an archive file is hashed; hashes of records that start in one
range of offsets are hashed together, ranges into wider ranges, up to one root
per file.  Replicas are compared from the roots down, and only branches that
differ are followed, so that damage is located by comparing few hashes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.stored import stored

PAGES_PER_FILE = 2_000
LEAF_RANGE = 1 << 16      # characters of offset under one lowest branch
FANOUT = 64               # ranges under the next wider range
LEVELS = 2                # the widest range then covers 4 MB; the root covers the file
CRLF = "\r\n"


def write_warc(pages: DataFrame, path: str, pages_per_file: int = PAGES_PER_FILE, date: dt.datetime | None = None) -> None:
    """Write pages (page_id, url, html) as compressed WARC files, one folder ``archive=<n>`` per file.

    Pages are dealt to files by a hash of their id and lie there in order of id.
    A missing url or html is empty.  ``date`` (UTC, by default now) is stated as
    the time of capture; replicas of one archive must state the same.
    """
    captured = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    archives = max(1, -(-pages.count() // pages_per_file))
    record = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")), F.lit(""), html)
    rows = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(archives)).alias("archive"), "page_id", record.alias("value"))
    (rows.repartition(archives, "archive").sortWithinPartitions("archive", "page_id", "value")
     .select("archive", "value").write.partitionBy("archive")
     .text(path, compression="gzip", lineSep=CRLF + CRLF))


def _records(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Offset, length, id and hash of each record of a compressed file.

    Bytes that cannot be read as records, up to the end of the file, are one
    last record without an id.
    """
    inflate = zlib.decompressobj(31)
    compressed, buffer, offset, ended = io.BytesIO(content), b"", 0, False

    def fill(size: int) -> bool:
        nonlocal buffer, ended
        parts, have = [buffer], len(buffer)
        while have < size and not ended:
            chunk = compressed.read(1 << 16)
            try:
                part = inflate.decompress(chunk) if chunk else inflate.flush()
            except zlib.error:
                part, chunk = b"", b""
            ended = not chunk
            parts.append(part)
            have += len(part)
        buffer = b"".join(parts)
        return have >= size

    while fill(1):
        while (head := buffer.find(b"\r\n\r\n")) < 0 and fill(len(buffer) + 1):
            pass
        size = re.search(rb"\r\nContent-Length: (\d+)\r\n", buffer[:head + 2]) if head >= 0 else None
        length = head + 4 + int(size[1]) + 4 if size else 0
        whole = buffer.startswith(b"WARC/") and length and fill(length) and buffer[length - 4:length] == b"\r\n\r\n"
        if not whole:
            digest = hashlib.sha256()
            start = offset
            while fill(1):
                digest.update(buffer)
                offset += len(buffer)
                buffer = b""
            yield start, offset - start, "", digest.hexdigest()
            return
        name = re.search(rb"\r\nWARC-Record-ID: <([^>\r\n]*)>", buffer[:head + 2])
        yield offset, length, name[1].decode("utf-8", "replace") if name else "", hashlib.sha256(buffer[:length]).hexdigest()
        offset += length
        buffer = buffer[length:]


def hash_records(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, length, record_id, hash) of every record of the archive files under ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"], strict=True):
                rows = pd.DataFrame(_records(content), columns=["offset", "length", "record_id", "hash"])
                rows.insert(0, "archive", name)
                yield rows

    named = files.select(F.regexp_extract("path", "archive=([^/]+)/", 1).alias("archive"), "content")
    return named.mapInPandas(read, "archive string, offset long, length long, record_id string, hash string")


def hash_tree(records: DataFrame) -> DataFrame:
    """Branches (archive, level, branch, hash) over records; level ``LEVELS`` holds the roots.

    A branch is the range of offsets numbered ``branch``; its hash covers the
    ordered hashes of the branches, or records, that start in it.
    """
    below = records.select("archive", F.col("offset").alias("place"), (F.col("offset") / LEAF_RANGE).cast("long").alias("branch"),
                           F.concat_ws(":", F.col("offset").cast("string"), "hash").alias("hash"))
    levels = []
    for level in range(LEVELS + 1):
        branches = below.groupBy("archive", "branch").agg(F.sha2(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"]), ","), 256).alias("hash"))
        levels.append(branches.select("archive", F.lit(level).alias("level"), "branch", "hash"))
        up = F.lit(0) if level + 1 >= LEVELS else (F.col("branch") / FANOUT)
        below = branches.select("archive", F.col("branch").alias("place"), up.cast("long").alias("branch"), "hash")
    tree = levels[0]
    for branches in levels[1:]:
        tree = tree.unionByName(branches)
    return tree


def audit(records: DataFrame, tree: DataFrame, other_records: DataFrame, other_tree: DataFrame) -> DataFrame:
    """Records in which two replicas differ, found by descending only through differing branches.

    Within those branches records are matched by their ids, and repeated ids by
    their order, so a record that grew, shrank, went missing or came new is one
    finding, though it moves all records after it.
    ``finding`` is ``changed``, ``missing`` (not in the second replica) or
    ``added`` (only there).  Equal replicas give no rows.
    """
    def level(of: DataFrame, n: int) -> DataFrame:
        return of.where(F.col("level") == n).select("archive", "branch", "hash")

    suspects = None
    for n in range(LEVELS, -1, -1):
        mine, others = level(tree, n), level(other_tree, n)
        if suspects is not None:
            within = F.lit(0) if n + 1 >= LEVELS else (F.col("branch") / FANOUT)
            mine, others = (t.withColumn("parent", within.cast("long"))
                            .join(suspects, ["archive", "parent"], "left_semi").drop("parent") for t in (mine, others))
        differ = mine.withColumnRenamed("hash", "one").join(others.withColumnRenamed("hash", "two"), ["archive", "branch"], "full")
        suspects = differ.where(~F.col("one").eqNullSafe(F.col("two"))).select("archive", F.col("branch").alias("parent"))

    def suspected(rows: DataFrame) -> DataFrame:
        order = F.row_number().over(Window.partitionBy("archive", "record_id").orderBy("offset"))
        return (rows.withColumn("parent", (F.col("offset") / LEAF_RANGE).cast("long"))
                .join(suspects, ["archive", "parent"], "left_semi").withColumn("copy", order))

    keys = ["archive", "record_id", "copy"]
    one = suspected(records).select(*keys, "offset", "length", "hash")
    two = suspected(other_records).select(*keys, F.col("offset").alias("other_offset"), F.col("length").alias("other_length"),
                                          F.col("hash").alias("other_hash"))
    finding = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return (one.join(two, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))
            .select("archive", F.coalesce("offset", "other_offset").alias("offset"), "record_id", "length", "other_length", finding.alias("finding")))


def audit_replicas(spark: SparkSession, path: str, other_path: str) -> DataFrame:
    """Hash the archive files of two replicas and report the records in which they differ."""
    one, two = (stored(hash_records(spark, p), "archive-records") for p in (path, other_path))
    return audit(one, stored(hash_tree(one), "archive-tree"), two, stored(hash_tree(two), "archive-tree"))
