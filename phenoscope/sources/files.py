"""Text files as a study has them: each with its own header, some without columns that others have.

The header of every file is read first. Files with equal headers are then read together, and their columns are
matched by name, so a column's place does not matter and one that a file lacks is null.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_BYTES = 1 << 20  # a header is read up to this length
HEADERS_AT_ONCE = 32
BYTE_ORDER_MARK = "\ufeff"


def files_in(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Paths of the folder's non-hidden files whose names end so, sorted; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s for s in fs.listStatus(path) if s.isFile()] if fs.exists(path) else []
    names = [s.getPath().getName() for s in found]
    return sorted(f"{folder.rstrip('/')}/{n}" for n in names if n.endswith(ending) and not n.startswith((".", "_")))


def header(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """Column names of a file; none for an empty one. Only the first line is read."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(where)
    try:
        bounded = jvm.org.apache.commons.io.input.BoundedInputStream(stream, HEADER_BYTES)
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(bounded, "UTF-8")).readLine()
    finally:
        stream.close()
    if line is None:
        return ()
    return tuple(next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)], delimiter=sep)))


def by_header(spark: SparkSession, paths: Iterable[str], sep: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each header; many files are opened at a time."""
    paths, groups = list(paths), defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for path, names in zip(paths, pool.map(lambda path: header(spark, path, sep), paths)):
            groups[names].append(path)
    return dict(groups)


def files_below(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The files in a folder and its subfolders, by their path below it; none if there is no such folder.

    A folder that holds files named part-... is one file, written in parts.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = defaultdict(list)
    listing = fs.listFiles(path, True) if fs.exists(path) else None
    while listing is not None and listing.hasNext():
        full = listing.next().getPath()
        if not full.getName().startswith((".", "_")):
            below = full.toUri().getPath().removeprefix(_plain_root(spark, root))
            found[re.sub(PART, "", below)].append(full.toString())
    return {name: sorted(found[name]) for name in sorted(found)}


PART = r"/part-[^/]*$"


def _plain_root(spark: SparkSession, root: str) -> str:
    """The folder's full path with a slash at its end, without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"


def name_below(spark: SparkSession, root: str) -> Column:
    """The name that ``files_below`` gives the file of a row."""
    start = _plain_root(spark, root)
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.substr(full, F.locate(start, full) + len(start)), PART, "")


def with_line_breaks(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Those of the files that have a line break within a quoted field: some line holds an odd number of quotes."""
    if not paths:
        return set()
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    odd = spark.read.text(list(paths)).where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("path")).distinct()
    plain = lambda path: re.sub(r"^\w+:/+", "/", path)
    broken = {plain(unquote(r.path)) for r in odd.collect()}  # names of files, not rows
    return {path for path in paths if plain(path) in broken}


def text_frames(spark: SparkSession, paths: Sequence[str], sep: str, lines_in_text: bool = False) -> Iterator[tuple[tuple[str, ...], DataFrame]]:
    """For each header its column names and the rows of its files, as text columns _0, _1 and so on.

    Places stand for names because headers may repeat a name or have names that differ in case only.
    """
    for names, group in by_header(spark, paths, sep).items():
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        reader = spark.read.schema(schema).option("sep", sep).option("header", True).option("escape", '"')
        # a mark that no text has stands for nothing between separators, so "" stays an empty text
        reader = reader.option("nullValue", "\0").option("multiLine", lines_in_text).option("maxColumns", len(names) + 1)
        if names:
            yield names, reader.csv(group)


def read_files(
    spark: SparkSession, paths: Sequence[str], columns: str, sep: str, required: Sequence[str] = (), lines_in_text: bool = False, root: str | None = None
) -> DataFrame:
    """Rows of all files with ``columns`` (DDL), ``file_name`` and ``file_time``, the time a file was last changed.

    With ``root``, ``file_name`` is the path below that folder.

    An absent column is null, unless it is ``required``: then the error names the file. An empty field is null, but for
    a quoted one of a text column, which is an empty text.
    ``lines_in_text`` allows line breaks within quoted fields; such files are read by one task each.
    """
    wanted = T.StructType.fromDDL(columns)
    parts = []
    for names, group in by_header(spark, paths, sep).items():
        missing = sorted(set(required) - set(names))
        if missing:
            raise ValueError(f"{group[0]} has no column {', '.join(missing)}")
    for names, rows in text_frames(spark, paths, sep, lines_in_text):
        found = []
        for f in wanted:
            value = F.col(f"_{names.index(f.name)}") if f.name in names else F.lit(None)
            value = value if f.dataType == T.StringType() else F.nullif(value, F.lit(""))
            found.append(value.cast(f.dataType).alias(f.name))
        parts.append(
            rows.select(*found, (F.col("_metadata.file_name") if root is None else name_below(spark, root)).alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"))
        )
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return spark.createDataFrame([], T.StructType([*wanted, T.StructField("file_name", T.StringType()), T.StructField("file_time", T.TimestampType())]))


def partition_value(folder_name: str) -> str:
    """The value in a partition folder's name, ``column=value``."""
    return unquote(folder_name.split("=", 1)[1])
