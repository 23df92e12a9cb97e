"""Versioned tables over plain Parquet: snapshots, history, time travel and restore.

Layout under a root folder (a shared file system on a cluster):

    <root>/<layer>/<table>/g=<generation>/_batch=<id>/part-*.parquet   data, never modified
    <root>/<layer>/<table>/_history/part-*.parquet                      one row per version

A *generation* holds data of one schema family: a replace starts a new
generation, an append adds a `_batch` folder to the current one (so appends
never rewrite old data), and a restore points back at an older version's
batches. Each history row names the generation, the batches and the schema
of its version, so any version can be read back exactly, types included.

A table may also keep *hidden* columns: stored in its files but not part of
its schema (for example a record key that incremental loads check against).
Readers see only the schema's columns unless they ask for the hidden ones.

Writes store data first and append the history row last; a failed data write
is therefore never visible. Limits: one writer per table, no transaction
spanning tables, and an upsert rewrites the table.

A version may leave out some files of its batches: `erase` stores the other
rows of the files it touches anew and revises the history rows of all versions
that showed them. The highest revision of a version counts.

For SQL users each table is published in the session catalog as the view
`<layer>.<table>` over its current version.
"""

from __future__ import annotations

import datetime as dt
import getpass
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("operation", T.StringType(), False),
        T.StructField("operation_parameters", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("restored_version", T.LongType(), True),
        T.StructField("generation", T.StringType(), False),
        T.StructField("batches", T.ArrayType(T.StringType()), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("hidden_json", T.StringType(), True),
        T.StructField("partition_by", T.ArrayType(T.StringType()), True),
        T.StructField("left_out", T.ArrayType(T.StringType()), True),
        T.StructField("revision", T.IntegerType(), True),
    ]
)

# Operation labels written to history.
CREATE_OR_REPLACE = "CREATE OR REPLACE TABLE"
APPEND = "WRITE"
RESTORE = "RESTORE"
MERGE = "MERGE"
ERASE = "ERASE"

# Batches written by this process. Only their files are ever deleted.
_written_here: set[str] = set()


class VersionError(ValueError):
    """A version that does not exist, or a history that is inconsistent."""


def create_layers(spark: SparkSession, layers: Iterable[str] = ("bronze", "silver", "gold")) -> None:
    """Create the layer namespaces if missing (idempotent)."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")


class VersionedTable:
    """A table whose every write adds a version; older versions stay readable."""

    def __init__(self, spark: SparkSession, root: str, layer: str, name: str):
        self.spark = spark
        self.layer = layer
        self.name = name
        self.path = f"{root.rstrip('/')}/{layer}/{name}"
        self.history_path = f"{self.path}/_history"
        # History as last read or written by this object; valid because a table has one writer.
        self._cached: list | None = None
        self.last_batch: str | None = None

    # ------------------------------------------------------------------ history
    def _entries(self) -> list:
        """History rows in version order; metadata only, one row per write."""
        if self._cached is None:
            self._cached = self._read_entries()
        return self._cached

    def refresh(self) -> None:
        """Forget the cached history, to see writes made through another handle."""
        self._cached = None

    def _read_entries(self) -> list:
        try:
            rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path).collect()
        except Exception as exc:  # no history folder yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        newest = {}
        for r in sorted(rows, key=lambda r: (r.version, r.revision or 0)):
            if r.version in newest and (newest[r.version].revision or 0) == (r.revision or 0):
                raise VersionError(f"table {self.layer}.{self.name}: two history rows share version {r.version}")
            newest[r.version] = r
        return list(newest.values())

    def history(self) -> DataFrame:
        """One audit row per version, newest first."""
        return (
            self.spark.createDataFrame(self._entries(), HISTORY_SCHEMA)
            .select("version", "timestamp", "user_id", "operation", "operation_parameters", "restored_version")
            .orderBy(F.desc("version"))
        )

    def exists(self) -> bool:
        return bool(self._entries())

    def current_version(self) -> int:
        entries = self._entries()
        if not entries:
            raise VersionError(f"table {self.layer}.{self.name} has no version")
        return entries[-1].version

    def _entry(self, version: int | None):
        entries = self._entries()
        if not entries:
            raise VersionError(f"table {self.layer}.{self.name} has no version")
        if version is None:
            return entries[-1]
        for e in entries:
            if e.version == version:
                return e
        raise VersionError(f"table {self.layer}.{self.name} has no version {version}")

    def _append_history(self, operation: str, generation: str, batches: Sequence[str], schema: T.StructType,
                        params: dict | None = None, restored_version: int | None = None,
                        hidden: T.StructType | None = None, partition_by: Sequence[str] | None = None,
                        left_out: Iterable[str] = (), revised: Sequence[tuple] = ()) -> int:
        """Add a version; `revised` rows replace those of earlier versions in the same write."""
        entries = self._entries()
        version = entries[-1].version + 1 if entries else 0
        row = (
            version,
            dt.datetime.now(dt.timezone.utc),
            _user(),
            operation,
            {str(k): str(v) for k, v in (params or {}).items()},
            restored_version,
            generation,
            list(batches),
            schema.json(),
            hidden.json() if hidden is not None and hidden.fields else None,
            list(partition_by) if partition_by else None,
            sorted(left_out) or None,
            0,
        )
        self.spark.createDataFrame([*revised, row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(self.history_path)
        self._cached = None
        self.publish()
        return version

    # ------------------------------------------------------------------ reads
    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(_json_loads(self._entry(version).schema_json))

    def hidden_schema(self, version: int | None = None) -> T.StructType:
        e = self._entry(version)
        return T.StructType.fromJson(_json_loads(e.hidden_json)) if e.hidden_json else T.StructType([])

    def read(self, version: int | None = None, hidden: bool = False, batches: Sequence[str] | None = None,
             files: Iterable[str] | None = None) -> DataFrame:
        """Rows of a version (the current one by default) with that version's own schema.

        `hidden` adds the hidden columns; `batches` restricts the read to
        some of the version's batches (such as the one just appended) and
        `files` to some of their files.
        """
        e = self._entry(version)
        schema = T.StructType.fromJson(_json_loads(e.schema_json))
        if hidden:
            schema = T.StructType(schema.fields + self.hidden_schema(version).fields)
        gen_path = f"{self.path}/g={e.generation}"
        chosen = list(e.batches) if batches is None else [b for b in e.batches if b in set(batches)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("_batch", T.StringType(), True)])
        df = self.spark.read.schema(full).option("basePath", gen_path).parquet(
            *[f"{gen_path}/_batch={b}" for b in chosen]
        )
        if files is not None:
            df = df.where(self._stored_name().isin(sorted(files)))
        elif e.left_out:
            df = df.where(~self._stored_name().isin(e.left_out))  # Spark skips the files before it reads any
        # Folder-layout columns not in the schema (hidden ones not asked for) are left out.
        return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])

    def _stored_name(self) -> Column:
        """The file of a row, named from the table's folder on."""
        return F.substring_index(F.col("_metadata.file_path"), f"/{self.name}/", -1)

    def describe(self, version: int | None = None) -> DataFrame:
        """The schema as rows of `col_name`, `data_type`."""
        rows = [(f.name, f.dataType.simpleString()) for f in self.schema(version).fields]
        return self.spark.createDataFrame(rows, "col_name string, data_type string")

    # ------------------------------------------------------------------ writes
    def _write_batch(self, df: DataFrame, generation: str, partition_by: Sequence[str] | None = None,
                     sort_within: Sequence[str] | None = None) -> str:
        batch = uuid.uuid4().hex
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/g={generation}/_batch={batch}")
        self.last_batch = batch
        _written_here.add(batch)
        return batch

    def partition_columns(self, version: int | None = None) -> list[str]:
        return list(self._entry(version).partition_by or [])

    def replace(self, df: DataFrame, params: dict | None = None, operation: str = CREATE_OR_REPLACE,
                hidden: Sequence[str] = (), partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] | None = None) -> int:
        """Store `df` as the whole new content, in a new generation; the schema may change.

        Columns named in `hidden` are stored but kept out of the schema.
        `partition_by` lays files out in folders by those columns, so reads
        filtered on them skip the other folders. `sort_within` orders each
        task's rows before writing, so Parquet row-group statistics let
        filters on those columns skip data without extra folders or files.
        """
        generation = uuid.uuid4().hex
        batch = self._write_batch(df, generation, partition_by, sort_within)
        visible = T.StructType([f for f in df.schema.fields if f.name not in set(hidden)])
        hidden_schema = T.StructType([f for f in df.schema.fields if f.name in set(hidden)])
        return self._append_history(operation, generation, [batch], visible, params, hidden=hidden_schema,
                                    partition_by=partition_by)

    def append(self, df: DataFrame, evolve: bool = False, params: dict | None = None,
               operation: str = APPEND, sort_within: Sequence[str] | None = None) -> int:
        """Add rows; new columns need `evolve=True` and old rows read them as null.

        A column whose type differs from the table's is an error; nothing is
        widened. Hidden columns of the table may be supplied too.
        """
        if not self.exists():
            return self.replace(df, params, operation)
        current = self._entry(None)
        schema = T.StructType.fromJson(_json_loads(current.schema_json))
        hidden = self.hidden_schema()
        hidden_names = {f.name for f in hidden.fields}
        visible_in = T.StructType([f for f in df.schema.fields if f.name not in hidden_names])
        merged = check_append_schema(schema, visible_in, evolve)
        check_append_schema(hidden, T.StructType([f for f in df.schema.fields if f.name in hidden_names]), False)
        aligned = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in list(merged.fields) + list(hidden.fields)])
        partition_by = self.partition_columns()
        batch = self._write_batch(aligned, current.generation, partition_by, sort_within)
        return self._append_history(operation, current.generation, list(current.batches) + [batch], merged, params,
                                    hidden=hidden, partition_by=partition_by, left_out=current.left_out or ())

    def restore(self, version: int) -> int:
        """Make an earlier version current again as a new version; copies and deletes nothing."""
        e = self._entry(version)  # raises for an unknown version before anything is written
        schema = T.StructType.fromJson(_json_loads(e.schema_json))
        return self._append_history(RESTORE, e.generation, list(e.batches), schema,
                                    {"version": version}, restored_version=version,
                                    hidden=self.hidden_schema(version), partition_by=e.partition_by,
                                    left_out=e.left_out or ())

    # ------------------------------------------------------------------ changes of single files
    def _stored_files(self, keys: DataFrame, columns: Sequence[str], key: Callable[..., Column], folders: str
                      ) -> dict[str, bool]:
        """Each stored file that has rows, and whether one of them has its key in `keys` (distinct, one column)."""
        types = {f.name: f for f in [*self.schema().fields, *self.hidden_schema().fields]}
        rows = self.spark.read.schema(T.StructType([types[c] for c in columns])).parquet(f"{self.path}/{folders}")
        hits = keys.select(F.col(keys.columns[0]).alias("_key"), F.lit(True).alias("_hit"))
        found = (rows.select(key(*columns).alias("_key"), self._stored_name().alias("_file"))
                 .join(hits, "_key", "left").groupBy("_file").agg(F.max("_hit").alias("_hit")))
        return {r["_file"]: bool(r["_hit"]) for r in found.collect()}  # one row per file

    def _store_others(self, entry, files: set[str], keys: DataFrame, columns: Sequence[str],
                      key: Callable[..., Column], sort_within: Sequence[str] | None) -> str:
        """Store the rows of `files` whose key is not in `keys` as a new batch."""
        rows = self.read(entry.version, hidden=True, batches=[_batch_of(f) for f in files], files=files)
        hits = keys.select(F.col(keys.columns[0]).alias("_key"))
        kept = rows.withColumn("_key", key(*columns)).join(hits, "_key", "left_anti").select(*rows.columns)
        return self._write_batch(kept, entry.generation, entry.partition_by, sort_within)

    def erase(self, keys: DataFrame, column: str, key: Callable[[str], Column] = F.col,
              sort_within: Sequence[str] | None = None) -> list[str]:
        """Erase all rows whose `key(column)` is in `keys`, from every version and every stored file.

        `keys` has one column of distinct values and must stay readable until the
        call returns. Only files that hold such rows are written anew, without
        them; version numbers stay, and one version is added for the record. A
        call that finds no such rows writes nothing. Files of interrupted
        writes, which no version shows, are searched as well.

        The old files are deleted if this process wrote them. Those of earlier
        runs leave every version too, but stay on storage: their names, from
        the table's folder on, are returned for the owner of the storage to
        delete. DataFrames read from the table before the call are void after it.
        """
        stored = self._stored_files(keys, [column], key, "g=*/_batch=*")
        hit = {f for f, found in stored.items() if found}
        if not hit:
            return []
        by_batch = defaultdict(set)
        for f in stored:
            by_batch[_batch_of(f)].add(f)
        shown = {e.version: {f for b in e.batches for f in by_batch[b]} - set(e.left_out or ()) for e in self._entries()}
        # Files shown by the same versions are replaced together, so that each version keeps exactly its own rows.
        groups = defaultdict(set)
        for f in hit:
            groups[tuple(v for v, files in shown.items() if f in files)].add(f)
        added = defaultdict(list)
        for versions, files in groups.items():
            if versions:
                batch = self._store_others(self._entry(versions[-1]), files, keys, [column], key, sort_within)
                for v in versions:
                    added[v].append(batch)
        if added:
            revised = []
            for e in self._entries():
                if e.version in added:
                    batches, left_out = _without(e, by_batch, hit)
                    revised.append(tuple({**e.asDict(), "batches": batches + added[e.version], "left_out": left_out,
                                          "revision": (e.revision or 0) + 1}[c] for c in HISTORY_SCHEMA.names))
            last = dict(zip(HISTORY_SCHEMA.names, revised[-1])) if self.current_version() in added else self._entry(None).asDict()
            self._append_history(ERASE, last["generation"], last["batches"], self.schema(), {"files": len(hit)},
                                 hidden=self.hidden_schema(), partition_by=last["partition_by"],
                                 left_out=last["left_out"] or (), revised=revised)
        return self._delete(hit)

    def _delete(self, files: Iterable[str]) -> list[str]:
        """Delete the files that this process wrote; return the others."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        others = []
        for f in sorted(files):
            if _batch_of(f) in _written_here:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{f}")
                path.getFileSystem(conf).delete(path, False)
            else:
                others.append(f)
        self.spark.catalog.refreshTable(f"`{self.layer}`.`{self.name}`")
        return others

    def batches_with_param(self, key: str, value: str) -> list[str]:
        """Batches added by the write whose parameter `key` equals `value` (empty if none)."""
        entries = self._entries()
        for i, e in enumerate(entries):
            if e.operation_parameters and e.operation_parameters.get(key) == value:
                before = set(entries[i - 1].batches) if i > 0 and entries[i - 1].generation == e.generation else set()
                return [b for b in e.batches if b not in before]
        return []

    def last_params(self, key: str) -> set[str]:
        """Values of one operation parameter over all versions (used for idempotent writers)."""
        return {e.operation_parameters.get(key) for e in self._entries()
                if e.operation_parameters and key in e.operation_parameters}

    # ------------------------------------------------------------------ SQL
    def publish(self) -> None:
        """Expose the current version to SQL as the view `<layer>.<table>`."""
        e = self._entry(None)
        schema = T.StructType.fromJson(_json_loads(e.schema_json))
        create_layers(self.spark, [self.layer])
        # One catalog table per generation and schema: an evolved schema gets its own entry.
        schema_tag = hashlib.sha1(e.schema_json.encode()).hexdigest()[:8]
        gen_table = f"`{self.layer}`.`{self.name}__g{e.generation[:12]}_{schema_tag}`"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        gen_path = f"{self.path}/g={e.generation}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {gen_table} ({cols}, `_batch` string) USING parquet "
            f"PARTITIONED BY (`_batch`) LOCATION '{gen_path}'"
        )
        parts = " ".join(f"PARTITION (`_batch`='{b}') LOCATION '{gen_path}/_batch={b}'" for b in e.batches)
        if parts:
            self.spark.sql(f"ALTER TABLE {gen_table} ADD IF NOT EXISTS {parts}")
        names = ", ".join(f"`{f.name}`" for f in schema.fields)
        in_list = ", ".join(f"'{b}'" for b in e.batches) or "NULL"
        files = ", ".join(f"'{f}'" for f in e.left_out or ())
        others = f" AND substring_index(_metadata.file_path, '/{self.name}/', -1) NOT IN ({files})" if files else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.layer}`.`{self.name}` AS "
            f"SELECT {names} FROM {gen_table} WHERE `_batch` IN ({in_list}){others}"
        )


def check_append_schema(table: T.StructType, incoming: T.StructType, evolve: bool) -> T.StructType:
    """The table schema after appending rows of `incoming`; raises on type changes or unapproved new columns."""
    existing = {f.name: f for f in table.fields}
    new_fields = []
    for f in incoming.fields:
        if f.name in existing:
            if existing[f.name].dataType.simpleString() != f.dataType.simpleString():
                raise TypeError(
                    f"column {f.name}: table type {existing[f.name].dataType.simpleString()}, "
                    f"incoming {f.dataType.simpleString()}; replace the table to change a type"
                )
        else:
            new_fields.append(f)
    if new_fields and not evolve:
        raise ValueError(f"new columns {[f.name for f in new_fields]} need evolve=True")
    return T.StructType(list(table.fields) + [T.StructField(f.name, f.dataType, True) for f in new_fields])


def diff_schema(a: T.StructType, b: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns whose type differs between two schemas, or that exist in only one."""
    ta = {f.name: f.dataType.simpleString() for f in a.fields}
    tb = {f.name: f.dataType.simpleString() for f in b.fields}
    names = [f.name for f in a.fields] + [f.name for f in b.fields if f.name not in ta]
    return [(n, ta.get(n), tb.get(n)) for n in names if ta.get(n) != tb.get(n)]


def _batch_of(file: str) -> str:
    """The batch of a file named from the table's folder on."""
    return file.split("/")[1].removeprefix("_batch=")


def _without(entry, by_batch: dict[str, set[str]], files: set[str]) -> tuple[list[str], list[str]]:
    """An entry's batches and left-out files once it no longer shows `files`; batches with nothing left to show go."""
    hidden = set(entry.left_out or ()) | files
    batches = [b for b in entry.batches if not by_batch[b] or by_batch[b] - hidden]
    return batches, sorted(f for b in batches for f in by_batch[b] & hidden)


def _user() -> str | None:
    try:
        return getpass.getuser()
    except Exception:
        return None


def _json_loads(text: str):
    import json

    return json.loads(text)


def open_tables(spark: SparkSession, root: str) -> list[VersionedTable]:
    """Publish every versioned table stored under `root` to the session catalog.

    The default catalog lives in memory, so a new session reopening a root
    calls this to make `layer.table` readable from SQL again. Tables are
    found from the paths of their history files.
    """
    base = root.rstrip("/")
    try:
        files = spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/*/*/_history")
        names = (
            files.select(F.regexp_extract("_metadata.file_path", r"/([^/]+)/([^/]+)/_history/[^/]+$", 1).alias("layer"),
                         F.regexp_extract("_metadata.file_path", r"/([^/]+)/([^/]+)/_history/[^/]+$", 2).alias("name"))
            .distinct().orderBy("layer", "name").collect()
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    found = []
    for r in names:
        table = VersionedTable(spark, root, r.layer, r.name)
        if table.exists():
            table.publish()
            found.append(table)
    return found
