"""Bulk ingest of shapefile attribute records (the ``.dbf`` part), geometry discarded.

Each ``.dbf`` file is read as one binary row and decoded on the executors, some
records at a time: the header gives the record count, header and record lengths, then
32-byte field descriptors up to the terminator; records are fixed-width text
after a one-byte deletion flag.  Character fields longer than 255 bytes use
the common extension that stores the high byte of the length in the
decimal-count byte, so long free-text notes are read whole.  The format
pads text with spaces, so trailing spaces are not data and a blank field is
read as missing.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.session import ship_package


RECORDS_AT_ONCE = 10_000


def _value(raw: str, kind: str) -> str | None:
    """The text of a field, dates as yyyy-MM-dd; None where it is blank."""
    if kind == "C":
        # Fixed-width text is space padded: trailing spaces are padding
        # and an all-blank field is missing.
        return raw.rstrip(" \x00") or None
    text = raw.strip()
    if kind == "D":
        return f"{text[:4]}-{text[4:6]}-{text[6:8]}" if len(text) == 8 and text.isdigit() else None
    return text if text.strip("*") else None


def decode_dbf(content: bytes, encoding: str = "latin-1") -> Iterator[tuple[int, dict[str, list]]]:
    """The live records in portions: their number, and their values by field name."""
    n_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields, pos, start = [], 32, 1
    while pos < header_len - 1 and content[pos] != 0x0D:
        desc = content[pos:pos + 32]
        kind = chr(desc[11])
        length = desc[16] + (256 * desc[17] if kind == "C" else 0)
        if length:
            fields.append((desc[:11].split(b"\x00")[0].decode("ascii"), kind, start, length))
        start += length
        pos += 32
    record = np.dtype({"names": ["flag", *map(str, range(len(fields)))], "formats": ["S1", *[f"S{f[3]}" for f in fields]],
                       "offsets": [0, *[f[2] for f in fields]], "itemsize": record_len})
    whole = min(n_records, (len(content) - header_len) // record_len)
    for first in range(0, whole, RECORDS_AT_ONCE):
        part = np.frombuffer(content, record, min(RECORDS_AT_ONCE, whole - first), header_len + first * record_len)
        part = part[part["flag"] != b"*"]
        yield len(part), {name: [_value(raw.decode(encoding), kind) for raw in part[str(k)].tolist()]
                          for k, (name, kind, _, _) in enumerate(fields)}


def read_dbf_files(spark: SparkSession, paths, columns: Sequence[str]) -> DataFrame:
    """Attribute records of every ``.dbf`` file: ``file_name, record_no`` and ``columns``."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(paths)
    cols = list(columns)
    schema = "file_name string, record_no bigint, " + ", ".join(f"`{c}` string" for c in cols)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name, before = path.rstrip("/").split("/")[-1], 0
                for n, values in decode_dbf(content):
                    yield pd.DataFrame({"file_name": [name] * n, "record_no": range(before + 1, before + n + 1)} | {
                        c: pd.Series(values.get(c, [None] * n), dtype=object) for c in cols})
                    before += n

    return files.select("path", "content").mapInPandas(decode, schema).withColumn(
        "file_name", F.url_decode(F.regexp_replace("file_name", "[+]", "%2B")))


# Attribute names of the case shapefile, mapped to the case-record columns.
CASE_FIELDS = {
    "CASE_ID": "case_id",
    "CLUSTER_ID": "cluster_id",
    "NEA_ONSET_": "onset_date",
    "SEROTYPE": "serotype",
    "RESIDENTIA": "residential",
    "POSTAL": "postal",
}


def case_record_rows(records: DataFrame) -> DataFrame:
    """Case shapefile attributes typed as the exported case-record table."""
    return records.select(
        F.col("CASE_ID").alias("case_id"), F.col("CLUSTER_ID").alias("cluster_id"),
        F.col("NEA_ONSET_").try_cast("date").alias("onset_date"),
        F.col("SEROTYPE").alias("serotype"), F.col("RESIDENTIA").alias("residential"),
        F.col("POSTAL").try_cast("double").try_cast("bigint").alias("postal"))
