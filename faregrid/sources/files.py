"""Reading published trip files, and appending raw rows to a database.

Files of one format are read in one multi-file scan; each row is tagged with
the base name of its file (``source_file``) from Spark's hidden ``_metadata``
column, so files stay distinguishable after the scan.  A file may be stored as a
folder of parts, as Spark writes it; its name is then the folder's.  CSV files are read
with a header and every value as text, so no time is moved between zones and no
type depends on the rows that happen to be there; ``.csv.gz`` is decompressed by suffix (a
gzip file cannot be split, so its parallelism comes from the file count).
A suffix that is neither Parquet nor CSV is read as CSV.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_path():
    """Path of the file that a row was read from; that of the folder if it is stored in parts."""
    path = F.col("_metadata.file_path")
    last = F.substring_index(path, "/", -1)
    return F.when(last.startswith("part-"), F.left(path, F.length(path) - F.length(last) - 1)).otherwise(path)


def stored_name():
    """The last step of ``stored_path``; of a partition folder, its value.  Evaluated for every
    row, so without regular expressions, which take longer than reading the row."""
    return F.substring_index(F.substring_index(stored_path(), "/", -1), "=", -1)


def read_trip_files(spark: SparkSession, paths: list[str], file_format: str) -> DataFrame:
    """All rows of the given files, with ``source_file`` set to each file's name."""
    if file_format == "parquet":
        df = spark.read.parquet(*paths)
    elif file_format in ("csv", "csv_gzip"):
        df = spark.read.option("header", True).csv(paths)
    else:
        raise ValueError(f"unknown file format {file_format!r}")
    return df.withColumn("source_file", stored_name())


# Suffixes of stored trip files and the format each is read as.
SUFFIX_FORMATS = ((".parquet", "parquet"), (".csv.gz", "csv_gzip"), (".csv", "csv"))


def format_of(name: str, strict: bool) -> str:
    """Format of a file by its suffix.

    A url with another suffix is read as CSV (``strict=False``), as published
    links were; a stored file with an unknown suffix is an error (``strict``).
    """
    clean = name.rstrip(" ")
    for suffix, fmt in SUFFIX_FORMATS:
        if clean.endswith(suffix):
            return fmt
    if strict:
        raise ValueError(f"unknown trip file suffix: {name!r}")
    return "csv"


def read_local_files(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Stored trip files grouped by format (unknown suffixes raise), one scan per format."""
    groups: dict[str, list[str]] = {}
    for path in paths:
        groups.setdefault(format_of(path, strict=True), []).append(path)
    return {fmt: read_trip_files(spark, group, fmt) for fmt, group in sorted(groups.items())}


def _first_lines(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The first line of each text file, or of one of a folder's parts.  Lines are numbered
    first and then picked by number, as finding the texts themselves would sort them all."""
    start = F.col("_metadata.file_block_start").alias("start")
    lines = spark.read.text(paths).select(stored_path().alias("file"), start, F.monotonically_increasing_id().alias("n"), "value")
    first = {r.n: r.file for r in lines.where("start = 0").groupBy("file").agg(F.min("n").alias("n")).collect()}  # one row per file
    picked = lines.where(F.col("n").isin(list(first))).select("n", "value").collect()
    return {unquote(urlsplit(first[r.n]).path): r.value for r in picked}


def _agreeing(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Parquet files as few scans as their column types allow.  Types change at few
    points in time, so halving the files, in order, finds them in few attempts."""
    try:
        return [spark.read.option("mergeSchema", True).parquet(*paths).withColumn("source_file", stored_name())]
    except Exception as err:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(err):
            raise
    half = len(paths) // 2
    return _agreeing(spark, paths[:half]) + _agreeing(spark, paths[half:])


def schema_groups(spark: SparkSession, paths: list[str], file_format: str) -> list[DataFrame]:
    """Files of one format as one scan, or a few scans when their columns conflict.

    Published files drift over the years (a count stored as long, later as
    double; a fee column added).  Parquet footers are merged in one distributed pass:
    added columns merge, and only files that disagree on a column's type are read apart.
    They are combined once they have their raw types.  CSV files are text, but a scan takes
    its columns from one header, so files with different headers are read apart.
    """
    if file_format == "parquet":
        return _agreeing(spark, sorted(paths))
    first = _first_lines(spark, paths)
    headers: dict[str, list[str]] = {}
    for path in paths:
        headers.setdefault(first.get(urlsplit(path).path.rstrip("/"), ""), []).append(path)
    return [read_trip_files(spark, group, file_format) for _, group in sorted(headers.items())]


def read_manifest_files(
    spark: SparkSession, manifest: DataFrame, stored_paths: dict[str, str]
) -> dict[str, list[DataFrame]]:
    """Rows of the files a manifest lists, per raw table, as one scan per
    format and file schema (see :func:`schema_groups`).

    ``stored_paths`` maps every manifest url to where its file was stored; a url
    without a path is an error.  A file linked several times is read once.  Only
    the manifest's paths pass through the driver, never the rows.
    """
    links = manifest.select("url", "table_name", "file_format").distinct().collect()
    missing = sorted(str(r["url"]) for r in links if r["url"] not in stored_paths)
    if missing:
        raise ValueError(f"{len(missing)} linked files are not stored, such as {missing[0]}")
    groups: dict[tuple[str, str], set[str]] = {}
    for r in links:
        groups.setdefault((r["table_name"], r["file_format"]), set()).add(stored_paths[r["url"]])
    out: dict[str, list[DataFrame]] = {}
    for (table, fmt), paths in sorted(groups.items()):
        out.setdefault(table, []).extend(schema_groups(spark, sorted(paths), fmt))
    return out


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines ``(source_file, line)`` of CSV files, plain or gzip, stored in parts
    under ``<folder>/source_file=<name>/``."""
    return spark.read.text(folder).select(F.col("source_file").cast("string"), F.col("value").alias("line"))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a table of a relational database over JDBC.

    The table is created on the first append.  Connection details (user,
    password, driver) come from the caller; none are stored here.  Each task
    writes its partition in batches of ``batchsize`` rows.
    """
    options = {"batchsize": "10000"}
    options.update(properties or {})
    df.write.mode("append").jdbc(url, table, properties=options)
