"""Reading and writing audit tables.

A *tables folder* holds one parquet table per name (``<folder>/<name>.parquet``);
live databases are read through Spark's JDBC source with a partitioned,
pushed-down query. Writers only ever append, replace a table Spark wrote
itself, or overwrite the partitions of one batch, so reruns are repeatable.
Tables that streams change (``versions``) are read and appended to like others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailsync.schema import SQL_TEXT, width_of
from trailsync.sources.versions import VersionedTable, is_versioned


class SchemaMismatch(ValueError):
    pass


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a tables folder."""
    return read_path(spark, table_path(folder, name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, in its newest version if it has versions."""
    return VersionedTable(spark, path).read() if is_versioned(spark, path) else spark.read.parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A database table or sub-query read in parallel ranges of ``partition_column``.

    ``table`` may be a parenthesised query, which lets the database cut long
    text before it crosses the network. Filters and column pruning applied
    to the result are pushed into the generated SQL.
    """
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        raise ValueError("partition_column needs lower_bound and upper_bound")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions or 8)
        )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def check_schema(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns and types, in order."""
    found = [(f.name, f.dataType) for f in df.schema.fields]
    declared = [(f.name, f.dataType) for f in schema.fields]
    if found != declared:
        missing = [n for n, _ in declared if n not in dict(found)]
        extra = [n for n, _ in found if n not in dict(declared)]
        retyped = [
            f"{n}: {dict(found)[n].simpleString()} instead of {t.simpleString()}"
            for n, t in declared
            if n in dict(found) and dict(found)[n] != t
        ]
        raise SchemaMismatch(
            f"{what} does not match its declared schema; missing={missing} extra={extra} retyped={retyped}"
        )
    return df


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet and insist on the declared schema.

    Giving the reader the schema alone would fill a missing column with NULLs
    without a word, so the file schema is checked first.
    """
    return check_schema(spark.read.parquet(path), schema, path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    An existing table is left untouched (``mode('ignore')``); the table as it
    then stands is returned.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a parquet table, matching columns by name.

    Fails if the table exists and has other columns or types.
    """
    try:
        there = read_path(df.sparkSession, path)
    except AnalysisException:
        there = None  # no table yet
    if there is not None:
        columns = [c for c in there.columns if c in df.columns]
        check_schema(df.select(*columns, *(c for c in df.columns if c not in columns)), there.schema, f"rows for {path}")
    if is_versioned(df.sparkSession, path):
        VersionedTable(df.sparkSession, path).append(df)
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether ``df`` reads files of the table at ``path``."""
    there = unquote(urlsplit(path).path).rstrip("/")
    read = (unquote(urlsplit(f).path) for f in df.inputFiles())
    return any(f == there or f.startswith(f"{there}/") for f in read)


def findable_by(*columns: str) -> dict[str, str]:
    """Writer options for Parquet Bloom filters, by which a look for single values skips most row groups."""
    return {"parquet.bloom.filter.adaptive.enabled": "true", **{f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}}


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Replace the whole table at ``path``; a rerun leaves the same rows. ``options`` are passed to the writer.

    The old rows go first. So a table that ``df`` itself reads is refused, and
    left as it is; ``replace_from_self`` can do that.
    """
    if reads_from(df, path):
        raise ValueError(f"{path} can't be replaced by rows that are read from it")
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_from_self(df: DataFrame, path: str) -> str:
    """Replace a table with rows computed from that same table.

    The rows are first written beside it, and then both change names, so a
    failure leaves the old rows readable. Returns where the old table now lies;
    it is kept. Between the two renames there is no table at ``path``; one with
    versions has no such gap.
    """
    spark = df.sparkSession
    if is_versioned(spark, path):
        VersionedTable(spark, path).replace(df)
        return path
    new, old = (f"{path.rstrip('/')}.{kind}-{uuid.uuid4().hex}" for kind in ("new", "old"))
    df.write.parquet(new)
    at = spark._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for source, target in ((path, old), (new, path)):
        if not files.rename(at(source), at(target)):
            raise OSError(f"{source} can't be renamed to {target}")
    return old


def jdbc_column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` for a replica: its declared ``VARCHAR``
    widths for string columns (``sql_text`` keeps the dialect's text type)."""
    return ", ".join(
        f"{f.name} VARCHAR({width_of(f.name)})"
        for f in schema.fields
        if isinstance(f.dataType, T.StringType) and f.name != SQL_TEXT
    )


def ensure_jdbc_table(
    spark: SparkSession, url: str, table: str, schema: T.StructType, options: dict[str, str] | None = None
) -> None:
    """Create a database table with the replica layout unless it exists.

    Writes no rows; ``mode('ignore')`` leaves an existing table as it is.
    """
    writer = (
        spark.createDataFrame([], schema)
        .write.format("jdbc")
        .mode("ignore")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", jdbc_column_types(schema))
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_jdbc(df: DataFrame, url: str, table: str, *, batch_size: int = 10_000, options: dict[str, str] | None = None) -> None:
    """Append to a database table; one connection per partition, batched inserts."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
