"""Tables that change while others read them.

Such a table is a folder. Its rows lie in ``parts``, parquet folders that never
change, and each file in ``versions`` lists the parts that make up one version.
A writer writes new parts first and the next version's file last, so readers
always get a complete version, and a failed write leaves the last one in place.
A version also remembers the last micro-batch of each stream that wrote to the
table, so a replayed micro-batch changes nothing.

Rows may be dealt to buckets by a key. Then a change, or a look at a few keys,
touches only their buckets. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
#: Rows without a key.
NO_KEY = -1
#: Parts are merged until their files have about this many bytes.
FILE_BYTES = 128 << 20
#: So many parts of similar size become one.
MERGE_AT = 8
#: A writer removes parts and versions that it replaced itself after this many seconds, when no reader should need them any more.
KEEP_SECONDS = 24 * 3600


@dataclass(frozen=True)
class Part:
    folder: str
    size: int
    bucket: int | None = None
    first: bool = False  # from before the table's first change


@dataclass(frozen=True)
class Version:
    number: int
    schema: str
    key: str | None = None
    buckets: int = 0
    parts: tuple[Part, ...] = ()
    done: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """The table at ``path``, which ``create`` made."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._at = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._replaced: list[tuple[float, str]] = []
        self._made: set[str] = set()

    # ------------------------------------------------------------ reading

    def version(self) -> Version:
        """The newest version."""
        folder = self._at(f"{self.path}/versions")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        newest = self._at(folder, max(n for n in names if n.endswith(".json")))
        found = json.loads(_text(self.spark, self._files, newest))
        return Version(**found | {"parts": tuple(Part(**p) for p in found["parts"])})

    def read(self, buckets: Collection[int] | None = None, added: bool = False) -> DataFrame:
        """The newest version's rows; only of some ``buckets``, or only those ``added`` since the table began."""
        version = self.version()
        parts = [p for p in version.parts if (buckets is None or p.bucket in buckets) and not (added and p.first)]
        return self._rows(version, parts)

    def _rows(self, version: Version, parts: Collection[Part]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version.schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{p.folder}" for p in parts))

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Buckets that the keys of ``rows`` fall into, without that of rows that have no key."""
        version = self.version()
        found = rows.select(bucket_of(version.key, version.buckets).alias(BUCKET)).distinct().collect()
        return {r[0] for r in found} - {NO_KEY}

    # ------------------------------------------------------------ writing

    def has(self, batch: tuple[str, int] | None) -> bool:
        """Whether a stream's micro-batch, given by the stream's name and its number, is in the table."""
        return batch is not None and self.version().done.get(batch[0], -1) >= batch[1]

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Add rows, unless they are those of a micro-batch that is in the table. Small parts are merged."""
        if not self.has(batch):
            version = self.version()
            self._publish(version, (*version.parts, *self._write(version, rows)), batch)
            self.merge_small_parts()

    def replace(self, rows: DataFrame, buckets: Collection[int] | None = None, batch: tuple[str, int] | None = None) -> None:
        """Put ``rows`` in place of all rows, or of those in ``buckets``. They may be made from the table itself."""
        if not self.has(batch):
            version = self.version()
            kept = [p for p in version.parts if buckets is not None and p.bucket not in buckets]
            self._publish(version, (*kept, *self._write(version, rows)), batch)

    def merge_small_parts(self) -> None:
        """Turn parts of similar size into one, so that files stay few however often rows are added.

        A row is written again only when its part has grown about MERGE_AT times.
        """
        version = self.version()
        groups: dict[tuple, list[Part]] = {}
        for p in version.parts:
            if not p.first and p.size < FILE_BYTES:
                groups.setdefault((p.bucket, p.size.bit_length() // MERGE_AT.bit_length()), []).append(p)
        full = [parts for parts in groups.values() if len(parts) >= MERGE_AT]
        if full:
            merged = {p for parts in full for p in parts}
            files = max(1, sum(p.size for p in merged) // FILE_BYTES)
            rows = self._rows(version, merged)
            made = self._write(version, rows if version.key else rows.coalesce(files))
            self._publish(version, (*(p for p in version.parts if p not in merged), *made))

    def _write(self, version: Version, rows: DataFrame, first: bool = False) -> list[Part]:
        folder = f"parts/{uuid.uuid4().hex}"
        rows = rows.select(*T.StructType.fromJson(json.loads(version.schema)).fieldNames())
        if version.key is None:
            rows.write.parquet(f"{self.path}/{folder}")
            found = [(folder, None)]
        else:
            # Brings a bucket's rows together, but splits one that holds very many.
            dealt = rows.withColumn(BUCKET, bucket_of(version.key, version.buckets)).hint("rebalance", BUCKET)
            dealt.write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
            names = [f.getPath().getName() for f in self._files.listStatus(self._at(f"{self.path}/{folder}"))]
            found = [(f"{folder}/{n}", int(n.split("=")[1])) for n in names if n.startswith(BUCKET)]
        size = lambda f: self._files.getContentSummary(self._at(f"{self.path}/{f}")).getLength()
        self._made |= {f for f, _ in found}
        return [Part(f, size(f), bucket, first) for f, bucket in found]

    def _publish(self, old: Version | None, parts: Collection[Part], batch: tuple[str, int] | None = None) -> None:
        new = replace(old, number=old.number + 1, parts=tuple(parts), done=old.done | (dict([batch]) if batch else {}))
        target = self._at(f"{self.path}/versions/{new.number:012d}.json")
        draft = self._at(f"{self.path}/versions/.{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(asdict(new)).encode()))
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"{self.path} has another writer: version {new.number} is there already")
        self._made.add(f"versions/{target.getName()}")
        self._remove_replaced({p.folder for p in old.parts} - {p.folder for p in parts} | {f"versions/{old.number:012d}.json"})

    def _remove_replaced(self, names: set[str]) -> None:
        """Remove parts and versions that this writer made and replaced long enough ago."""
        now = time.monotonic()
        self._replaced += [(now, name) for name in names & self._made]
        for since, name in self._replaced:
            if now - since >= KEEP_SECONDS:
                self._files.delete(self._at(f"{self.path}/{name}"), True)
        self._replaced = [(since, f) for since, f in self._replaced if now - since < KEEP_SECONDS]


def bucket_of(key: str, buckets: int) -> Column:
    return F.when(F.col(key).isNull(), NO_KEY).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def is_versioned(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/versions")
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def create(rows: DataFrame, path: str, key: str | None = None, buckets: int = 32) -> VersionedTable:
    """The table at ``path``; if there is none, one that begins with ``rows``, in ``buckets`` by ``key`` if that is given."""
    table = VersionedTable(rows.sparkSession, path)
    if not is_versioned(rows.sparkSession, path):
        empty = Version(-1, rows.schema.json(), key, buckets if key else 0)
        table._publish(empty, table._write(empty, rows, first=True))
    return table


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The lasting id of the stream whose progress lies in the folder ``checkpoint``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/metadata")
    return json.loads(_text(spark, at.getFileSystem(spark._jsc.hadoopConfiguration()), at))["id"]


def _text(spark: SparkSession, files, path) -> str:
    opened = files.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
    finally:
        opened.close()
