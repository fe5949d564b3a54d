"""The registry store: keyed Parquet tables in a shared folder, changed by atomic commits.

Parquet has no ``MERGE``, and overwriting a path that the same job reads deletes its input
first. Files are therefore only ever added, and a commit says which of them count::

    <root>/<table>/commit=000012-5f3a/...            rows written for the 12th commit
    <root>/_commits/000/0000012.json                 every table's live folders after it

A commit covers all tables that a pass changes. It is written last, in one step: whoever reads
during the pass, or after a crash in the middle of it, sees every table as it was before, and
``at`` reads the state after an earlier commit. All folders of a table lie below one root, so
Spark reads it in one scan however many commits it took.

A table may be partitioned by a column (series: by month) or by ``bucket``, a hash of its key.
``upsert`` then rewrites only the buckets that hold a changed key.

Two writers may work at once. A commit fails with ``Conflict`` if a table that it changes has
changed since it was read; ``change`` runs the work again in that case. This needs a file system
that refuses to rename a file onto an existing one, as HDFS does. Listing, reading and renaming
go through Hadoop, so the same code runs on local disk, HDFS and object stores.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.session import ensure_checkpoint_dir

#: Partition column of a table kept in hash buckets of its key.
BUCKET = "bucket"
#: Buckets of a new table. Choose them so that one bucket fits into a task's memory.
BUCKETS = 16
_VERSION = "commit"
_LOG = "_commits"
_PER_FOLDER = 1000
_PUBLISH = Lock()
_Result = TypeVar("_Result")


class Conflict(RuntimeError):
    """Another writer has changed a table since this one read it."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores and scratch data (``spark.checkpoint.dir``)."""
    return ensure_checkpoint_dir(spark)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run."""
    return f"{work_root(spark)}/wardflow/{label}-{uuid.uuid4().hex[:12]}"


class Store:
    """Keyed tables under ``root``. Every write is a commit of its own unless it happens inside
    ``transaction``, whose writes become visible together at its end."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path("").getFileSystem(self._conf)
        self._made: list[str] = []  # data folders written by this object
        self._number: int | None = None  # commit that a transaction or an earlier state is based on
        self._base: dict = {}
        self._state: dict | None = None
        self._open = False

    # -- commits ---------------------------------------------------------------------------

    def _path(self, *parts: str):
        return self._hadoop.Path("/".join([self.root, *filter(None, parts)]))

    def _names(self, *parts: str) -> list[str]:
        path = self._path(*parts)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    @staticmethod
    def _file(number: int) -> tuple[str, str]:
        return f"{number // _PER_FOLDER:03d}", f"{number:07d}.json"

    def last_commit(self) -> int:
        """Number of the newest commit; 0 for an empty store."""
        for folder in sorted(self._names(_LOG), key=len)[::-1]:
            numbers = [int(n[:-5]) for n in self._names(_LOG, folder) if n.endswith(".json") and n[0].isdigit()]
            if numbers:
                return max(numbers)
        return 0

    def _load(self, number: int) -> dict:
        if not number:
            return {"tables": {}, "notes": {}}
        stream = self._fs.open(self._path(_LOG, *self._file(number)))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, number: int, state: dict) -> bool:
        """Make ``state`` the state after commit ``number``; false if that commit exists."""
        folder, name = self._file(number)
        draft, target = self._path(_LOG, folder, f"_{uuid.uuid4().hex}"), self._path(_LOG, folder, name)
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(state).encode()))
        finally:
            out.close()
        rename = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        try:
            with _PUBLISH:  # a local disk checks and renames in two steps
                self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(draft, target, options)
        except Py4JJavaError as error:
            self._fs.delete(draft, False)
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _view(self, number: int, open_: bool) -> Store:
        view = copy.copy(self)
        view._number, view._base = number, self._load(number)
        view._state, view._open = copy.deepcopy(view._base), open_
        return view

    def at(self, number: int) -> Store:
        """The store as it was after an earlier commit, for reading."""
        return self._view(number, False)

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """A view whose reads see its own writes and whose writes are committed together when the
        block ends; an error commits nothing. Inside another transaction it is a part of that one."""
        if self._open:
            yield self
            return
        view = self._view(self.last_commit(), True)
        view._made = []
        try:
            yield view
            view._commit()
        except BaseException:
            for path in view._made:
                self._fs.delete(self._hadoop.Path(path), True)
            raise
        finally:
            view._open = False
        self._made += view._made

    def _commit(self) -> None:
        number, state = self._number, self._state
        mine = {(kind, k) for kind in ("tables", "notes") for k, v in state[kind].items() if self._base[kind].get(k) != v}
        while mine and not self._publish(number + 1, state):
            number = self.last_commit()
            theirs = self._load(number)
            if changed := [k for kind, k in mine if theirs[kind].get(k) != self._base[kind].get(k)]:
                raise Conflict(f"changed meanwhile: {', '.join(sorted(changed))}")
            for kind, k in mine:
                theirs[kind][k] = state[kind][k]
            state = theirs

    def change(self, work: Callable[[Store], _Result], attempts: int = 20) -> _Result:
        """Run ``work`` in a transaction, and again from the newest state after a conflict."""
        for attempt in range(1, attempts + 1):
            try:
                with self.transaction() as store:
                    return work(store)
            except Conflict:
                if self._open or attempt == attempts:
                    raise
        raise ValueError("attempts must be positive")

    # -- notes: small values committed together with the tables --------------------------------

    def _now(self) -> dict:
        return self._load(self.last_commit()) if self._state is None else self._state

    def note(self, key: str, default=None):
        """A small value kept beside the tables, such as how far a stream has been stored."""
        return self._now()["notes"].get(key, default)

    def set_note(self, key: str, value) -> None:
        with self.transaction() as store:
            store._state["notes"][key] = value

    # -- reading -------------------------------------------------------------------------------

    def _table(self, name: str) -> dict | None:
        return self._now()["tables"].get(name)

    def exists(self, name: str) -> bool:
        return self._table(name) is not None

    def _folders(self, name: str, table: dict, versions: Sequence[str] | None = None) -> list[str]:
        """Live folders of a table: whole versions, or those of their partitions that still count."""
        out = []
        for version, parts in table["live"].items():
            if versions is None or version in versions:
                out += [version] if parts is None else [f"{version}/{p}" for p in parts]
        return [f"{self.root}/{name}/{p}" for p in out]

    def _scan(self, name: str, schema: T.StructType | None, versions: Sequence[str] | None = None) -> DataFrame | None:
        """All columns of the live rows, those of the storage layout included; ``None`` without any."""
        table = self._table(name)
        paths = self._folders(name, table, versions) if table else []
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema is not None:
            layout = [T.StructField(_VERSION, T.StringType())]
            if table["by"]:
                layout.append(T.StructField(table["by"][0], T._parse_datatype_string(table["by"][1])))
            reader = reader.schema(T.StructType([*schema.fields, *(f for f in layout if f.name not in schema.fieldNames())]))
        return reader.parquet(*paths)

    def read(self, name: str, schema: T.StructType, where=None) -> DataFrame:
        """The table's current rows; an empty DataFrame of ``schema`` if it was never written.
        ``where`` may filter on the partition column too, which prunes whole folders."""
        df = self._scan(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return (df if where is None else df.where(where)).select(*schema.fieldNames())

    def _new_versions(self, name: str) -> list[str]:
        old = (self._base["tables"].get(name) or {"live": {}})["live"]
        return [v for v in (self._table(name) or {"live": {}})["live"] if v not in old]

    def has_added(self, name: str) -> bool:
        """Whether this transaction has written rows to the table."""
        return bool(self._new_versions(name))

    def added(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that this transaction has written to the table so far."""
        new = self._new_versions(name)
        df = self._scan(name, schema, new) if new else None
        return self.spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())

    def count(self, name: str, schema: T.StructType) -> int:
        return self.read(name, schema).count()

    # -- writing -------------------------------------------------------------------------------

    def _write(self, name: str, df: DataFrame, by: str | None, keep: dict) -> None:
        version = f"{_VERSION}={self._number + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        self._made.append(path)
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(path)
        kind = [by, df.schema[by].dataType.simpleString()] if by else None
        # A partitioned write without rows leaves no folder to read.
        empty = by and not any("=" in n for n in self._names(name, version))
        self._state["tables"][name] = {"by": kind, "live": keep if empty else {**keep, version: None}}

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write the table's full new content."""
        with self.transaction() as store:
            store._write(name, df, partition_by, {})

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add rows; what is stored already is not rewritten."""
        with self.transaction() as store:
            store._write(name, df, partition_by, (store._table(name) or {"live": {}})["live"])

    def rewrite(self, name: str, schema: T.StructType, parts: Sequence, rule: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of some partitions (values of the partition column) by
        ``rule(their rows)``; the files of all others stay."""
        with self.transaction() as store:
            table = store._table(name)
            by, kind = table["by"]
            layout = T.StructField(by, T._parse_datatype_string(kind))
            old = store._scan(name, schema)
            old = store.spark.createDataFrame([], T.StructType([*schema.fields, layout])) if old is None else old.drop(_VERSION)
            gone = {f"{by}={p}" for p in parts}
            live = {}
            for version, kept in table["live"].items():
                held = [n for n in store._names(name, version) if "=" in n] if kept is None else kept
                left = [p for p in held if p not in gone]
                if left:
                    live[version] = kept if len(left) == len(held) else left
            rows = rule(old.where(F.col(by).isin(list(parts))))
            store._write(name, rows.select(*schema.fieldNames(), by), by, live)

    def bucket_of(self, name: str, key: str) -> F.Column:
        """Bucket of a row of a bucketed table."""
        count = self.note(f"buckets of {name}", self.buckets)
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def replace_bucketed(self, name: str, df: DataFrame, key: str) -> None:
        """Write the full new content of a table kept in buckets of ``key``."""
        with self.transaction() as store:
            store.set_note(f"buckets of {name}", store.buckets)
            rows = df.withColumn(BUCKET, store.bucket_of(name, key))
            store._write(name, rows.repartition(BUCKET), BUCKET, {})

    def merge_keys(self, name: str, schema: T.StructType, key: str, changed: DataFrame, rule: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of every bucket that holds a ``key`` of ``changed`` by ``rule(rows of those
        buckets)`` and return these buckets. At most one value per bucket is collected."""
        with self.transaction() as store:
            if not store.exists(name):
                store.set_note(f"buckets of {name}", store.buckets)
                store._state["tables"][name] = {"by": [BUCKET, "int"], "live": {}}
            bucket = store.bucket_of(name, key)
            if (store._table(name)["by"] or [None])[0] != BUCKET:  # written whole before: from now on in buckets
                store.replace_bucketed(name, store.read(name, schema), key)
            touched = sorted(r[0] for r in changed.select(bucket.alias(BUCKET)).distinct().collect())
            if touched:
                merged = lambda old: rule(old.drop(BUCKET)).withColumn(BUCKET, bucket).repartition(BUCKET)
                store.rewrite(name, schema, touched, merged)
            return touched

    # -- upkeep --------------------------------------------------------------------------------

    def tables(self) -> list[str]:
        return sorted(self._now()["tables"])

    def columns(self, name: str) -> list[str]:
        """Columns of a table, that of its partitions included; none if it has no rows."""
        df = self._scan(name, None)
        return [] if df is None else [c for c in df.columns if c != _VERSION]

    def remove(self, name: str, keys: DataFrame, key: str) -> int:
        """Delete the rows whose ``key`` is in ``keys`` and return their number. Only partitions that
        hold such a row are rewritten."""
        with self.transaction() as store:
            df = store._scan(name, None)
            df, by = df.drop(_VERSION), (store._table(name)["by"] or [None])[0]
            held = df.join(keys, key, "left_semi").groupBy(*([by] if by else [])).count().collect()
            total = sum(r["count"] for r in held)
            if total and by:
                schema = T.StructType([f for f in df.schema if f.name != by])
                store.rewrite(name, schema, [r[by] for r in held], lambda old: old.join(keys, key, "left_anti"))
            elif total:
                store.replace(name, df.join(keys, key, "left_anti"))
            return total

    def parts(self, name: str) -> int:
        """How many folders a read of the table lists."""
        table = self._table(name)
        return len(self._folders(name, table)) if table else 0

    def fold(self, name: str) -> None:
        """Rewrite a table of many commits into one, partitioned as before, so that reads list
        fewer folders and open larger files."""
        with self.transaction() as store:
            if store.parts(name) > 1:
                rows, by = store._scan(name, None).drop(_VERSION), (store._table(name)["by"] or [None])[0]
                store._write(name, rows.repartition(by).sortWithinPartitions(by) if by else rows, by, {})

    def purge(self, names: Sequence[str]) -> list[str]:
        """Delete what no longer counts in these tables, so that earlier states of them are gone.
        Only folders written through this object are deleted; the others are returned, for their
        owner to delete."""
        left = []
        for name in names:
            table = self._table(name)
            live = set(self._folders(name, table)) if table else set()
            for version in (n for n in self._names(name) if n.startswith(f"{_VERSION}=")):
                path = f"{self.root}/{name}/{version}"
                if path in live:
                    continue
                parts = [f"{path}/{n}" for n in self._names(name, version) if "=" in n]
                for dead in [p for p in parts if p not in live] if live & set(parts) else [path]:
                    if path in self._made:
                        self._fs.delete(self._hadoop.Path(dead), True)
                    else:
                        left.append(dead)
        return left
