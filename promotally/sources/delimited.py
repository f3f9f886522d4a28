"""Ingestion of raw weekly usage files as they arrive from billing mediation.

Files differ in separator (';' or ','), header spelling (case, quotes, a mis-decoded
byte-order mark) and sometimes arrive with every row packed into one field, or with a
title line above the header. The reader:

1. reads the start of each file for its first line (only file paths and header lines reach
   the driver, one per file);
2. sniffs the separator from that line and groups files with the same header line, since
   one CSV scan matches columns by position and must not mix column orders;
3. reads each group with one CSV scan, every column as text;
4. splits packed rows, promotes a header found in the data rows (when the file's header
   line was blank), and normalises names.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotally.sources.tables import USAGE_LINE_COLUMNS

# Byte-order mark as read correctly, and as read when UTF-8 is decoded as Latin-1.
BYTE_ORDER_MARKS = ("﻿", "ï»¿")

# Marker of a header line: the phone column's name, in any case.
HEADER_MARKER = "msisdn"

# Files whose first lines are fetched at the same time.
READ_AT_ONCE = 16


def normalize_header(name: str) -> str:
    """Lower case, without byte-order marks, double quotes or surrounding spaces."""
    for mark in BYTE_ORDER_MARKS:
        name = name.replace(mark, "")
    return name.replace('"', "").strip().lower()


def sniff_separator(first_line: str) -> str:
    """';' when the first line contains one, otherwise ','."""
    return ";" if ";" in (first_line or "") else ","


def first_lines(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, first line) of every file below folder that is not empty.

    Each file's first line is fetched by a task of its own that stops after it, so only the start of a file is
    read. Listing the files does not open them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    paths = [r.path for r in files.collect()]
    with ThreadPool(READ_AT_ONCE) as pool:
        lines = pool.map(lambda path: spark.read.text(path).first(), paths)
    return [(path, line.value) for path, line in zip(paths, lines) if line]


def source_name(path: F.Column) -> F.Column:
    """The weekly file a line came in, from its path as a URI: the file's name, or the name of the
    '.csv' folder holding it when the file was written as a folder of parts."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    name = F.when(parent.endswith(".csv"), parent).otherwise(F.substring_index(path, "/", -1))
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _read_group(spark: SparkSession, paths: list[str], sep: str) -> DataFrame:
    return spark.read.option("header", True).option("sep", sep).option("escape", '"') \
        .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(paths) \
        .withColumn("source_file", source_name(F.col("_metadata.file_path"))) \
        .withColumn("_position", F.monotonically_increasing_id())


def split_packed_rows(df: DataFrame, names=USAGE_LINE_COLUMNS) -> DataFrame:
    """A table that arrived as one column (plus source_file): split each row on the separator
    its header uses, and name the parts when their number matches the expected names."""
    packed = [c for c in df.columns if c not in ("source_file", "_position")][0]
    sep = sniff_separator(packed)
    header = [normalize_header(h) for h in packed.split(sep)]
    parts = F.split(F.col(packed), "\\;" if sep == ";" else ",", -1)
    target = list(names) if len(header) == len(names) else header
    return df.select(*[F.get(parts, i).alias(n) for i, n in enumerate(target)], "source_file", "_position")


def promote_header(df: DataFrame) -> DataFrame:
    """When the header line was blank, the header is the first data row of each file: take the
    column names from such a row and drop every row that repeats the header."""
    data_cols = [c for c in df.columns if c not in ("source_file", "_position")]
    is_header = F.lower(F.coalesce(F.col(data_cols[0]), F.lit(""))).contains(HEADER_MARKER)
    first = df.where(is_header).orderBy("_position").select(*data_cols).first()
    if first is None:
        return df
    names = [normalize_header(v) if v else c for v, c in zip(first, data_cols)]
    return df.where(~is_header).toDF(*names, "source_file", "_position")


def read_usage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw usage file below folder as one table of text columns plus source_file."""
    groups: dict[tuple[str, str], list[str]] = {}
    for path, line in first_lines(spark, folder):
        groups.setdefault((sniff_separator(line), line), []).append(path)
    frames = []
    for (sep, _), paths in sorted(groups.items()):
        df = _read_group(spark, paths, sep)
        df = df.toDF(*[normalize_header(c) if c not in ("source_file", "_position") else c for c in df.columns])
        if len(df.columns) == 3:
            df = split_packed_rows(df)
        if HEADER_MARKER not in df.columns:
            df = promote_header(df)
        frames.append(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                  for c in USAGE_LINE_COLUMNS], "source_file"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
