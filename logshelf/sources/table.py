"""A directory of application logs shown as one table.

``LogTable`` describes one log directory: its root, file format, data schema, the
time zone of its date and hour partitions and its reader options. ``read()`` returns
an ordinary batch DataFrame with the data columns followed by ``dt``, ``hour`` and
``app_id``. Those three are computed from each file's path and modification time
through Spark's ``_metadata`` column, so a filter on them skips files before they are
opened, and any other filter or projection is left to Spark.

Every scan has one shape: recursive file scan of the root, the keep rule on the
relative path, then the data columns plus the partition columns.
"""

from __future__ import annotations

import json as _json
import os
from collections.abc import Iterator
from functools import reduce
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logshelf.functions import paths as P
from logshelf.functions.times import check_time_zone, partition_dt, partition_hour
from logshelf.sources import schema as S
from logshelf.sources import wholefile
from logshelf.sources.tfile import read_tfile_frame

# Options fixed by the table description; a read may restate them but not change them.
_FIXED = {name.lower(): (name, attribute) for name, attribute in
          zip(S.FIXED_SETTINGS, ("root", "format", "infer_schema", "schema"))}
_ZONE_OPTION = "partitiontimezone"
_HADOOP_PREFIX = "hadoop."
_META_COLUMNS = ["_file_path", "_mtime", "_size", "_block_start", "_block_length"]
# Compressed with Spark's own event-log framing.
_FRAMED_SUFFIXES = {".lz4", ".snappy", ".lzf"}
# Paths fetched from a scan's file index per JVM call.
_LIST_CHUNK = 100_000


def _lower_keys(options: dict | None) -> dict:
    out: dict = {}
    for k, v in (options or {}).items():
        key = str(k).lower()
        if key.startswith(_HADOOP_PREFIX):
            key = key[len(_HADOOP_PREFIX):]
        out[key] = v if isinstance(v, str) else (str(v).lower() if isinstance(v, bool) else str(v))
    return out


def _is_true(value) -> bool:
    return str(value).strip().lower() == "true"


@dataclass(frozen=True)
class LogTable:
    """Immutable description of a log directory read as a table.

    Parameters mirror the catalog settings of a log table: ``root`` (the log
    directory), ``format`` (json, csv, text or tfile, any case), ``schema`` (Spark DDL;
    JSON and CSV only), ``infer_schema``, ``time_zone`` of the partitions (None for the
    session zone) and reader ``options`` handed to Spark's reader (keys starting with
    ``hadoop.`` go to the Hadoop configuration without that prefix). Inference reads at
    most ``inference_files`` files; fields that occur only in others are not found.
    """

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    format: str = "json"
    schema: str | None = None
    infer_schema: bool = False
    time_zone: str | None = None
    options: tuple = ()
    original_schema: str | None = field(default=None, repr=False)
    inference_files: int = S.INFERENCE_SAMPLE_FILES
    _cache: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def create(cls, spark: SparkSession, root: str, format: str = "json", schema: str | None = None,
               infer_schema: bool | None = False, time_zone: str | None = None,
               options: dict | str | None = None,
               inference_files: int = S.INFERENCE_SAMPLE_FILES) -> "LogTable":
        """Validate a table description eagerly and build it.

        Unknown formats, schemas on text or TFile, reserved column names, invalid DDL
        and empty or unknown time zones are rejected here, before any file is listed.
        """
        fmt = S.normalize_format(format)
        S.declared_schema(fmt, schema)
        check_time_zone(spark, time_zone)
        if isinstance(options, str):
            options = _json.loads(options) if options.strip() else {}
        opts = tuple(sorted(_lower_keys(options).items()))
        return cls(spark, root, fmt, None if S.is_blank(schema) else schema, bool(infer_schema),
                   time_zone, opts, None if S.is_blank(schema) else schema, inference_files)

    @classmethod
    def from_catalog_row(cls, spark: SparkSession, row) -> "LogTable":
        """Build a table from a catalog settings row (log_dir, file_format, schema_ddl, ...)."""
        get = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls.create(spark, get["log_dir"], get["file_format"], get.get("schema_ddl"),
                          bool(get.get("infer_schema") or False), get.get("partition_time_zone"),
                          get.get("reader_options"))

    # ------------------------------------------------------------------ schema
    def with_schema(self, ddl: str | None) -> "LogTable":
        """The same logs under another schema; ``None`` restores the original one.

        A blank DDL clears the declared schema (so the table reads ``value STRING``,
        or infers when inference is on). Earlier DataFrames keep their own schema.
        """
        if ddl is None:
            return replace(self, schema=self.original_schema, _cache={})
        S.declared_schema(self.format, ddl)
        return replace(self, schema=None if S.is_blank(ddl) else ddl, _cache={})

    @property
    def data_schema(self) -> StructType:
        """Data columns of the table, resolved once per table description."""
        if "schema" not in self._cache:
            self._cache["schema"] = self._resolve_schema()
        return self._cache["schema"]

    def _resolve_schema(self) -> StructType:
        declared = S.declared_schema(self.format, self.schema)
        if declared is not None:
            return declared
        if not self.infer_schema or self.format not in S.SCHEMA_FORMATS:
            return S.DEFAULT_SCHEMA
        return self._infer()

    def _infer(self) -> StructType:
        """Infer from at most ``inference_files`` kept files, chosen repeatably.

        The sample is the files with the lowest hashes of their relative paths, so the
        same tree always gives the same schema. In-flight copies are inferred from their lines.
        """
        listing = self.files()
        sample = (listing.orderBy(F.xxhash64("rel_path"), "rel_path")
                  .limit(self.inference_files).select("path").collect())
        if not sample:
            return S.DEFAULT_SCHEMA
        opts = self._reader_options(dict(self.options))
        native = [S.escape_glob(r.path) for r in sample if not r.path.endswith(("._COPYING_", ".zstd"))]
        unsplit = [S.escape_glob(r.path) for r in sample if r.path.endswith(".zstd")]
        rest = [r.path for r in sample if r.path.endswith("._COPYING_")]
        schemas = []
        if native:
            schemas.append(S.infer_from_paths(self.spark, self.format, native, opts))
        if unsplit:
            schemas.append(S.infer_from_paths(wholefile.unsplit_session(self.spark), self.format, unsplit, opts))
        if rest:
            schemas.append(self._infer_whole(rest, opts))
        if len(schemas) == 1:
            return schemas[0]
        known = [sch for sch in schemas if sch != S.DEFAULT_SCHEMA]
        if not known:
            return S.DEFAULT_SCHEMA
        merged = reduce(S.widest_type, known)
        # CSV values belong to columns by place, so only JSON fields may be put in order.
        fields = merged.fields if self.format == "csv" else sorted(merged.fields, key=lambda f: f.name)
        return S.check_no_reserved(StructType(fields))

    def _infer_whole(self, paths: list[str], opts: dict) -> StructType:
        pairs = self.spark.sparkContext.wholeTextFiles(",".join(S.escape_glob(p) for p in paths))
        files = self.spark.createDataFrame(pairs, "path string, content string")
        lines = files.select(F.explode(F.filter(wholefile.content_lines(F.col("content")),
                                                lambda x: ~x.rlike(r"^\s*$"))).alias("line"))
        reader = self.spark.read.options(**opts)
        rdd = lines.rdd.map(lambda r: r[0])
        schema = (reader.option("inferSchema", "true").csv(rdd) if self.format == "csv" else reader.json(rdd)).schema
        return S.check_inferred(schema)

    # ------------------------------------------------------------------ listing
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path

    def root_exists(self) -> bool:
        fs, path = self._fs()
        return bool(fs.exists(path))

    def _copying_statuses(self, entries: list[str] | None = None) -> list[tuple[str, int, int]]:
        """In-flight copies (``*._COPYING_``) below the root, found with Hadoop globs.

        Spark's file index never lists such files. Hadoop expands one glob per depth
        level on the JVM side; only the matching copies cross into Python.
        """
        fs, path = self._fs()
        jvm = self.spark.sparkContext._jvm
        base = path.toString().rstrip("/")
        starts = [base + "/" + S.escape_glob(e) for e in entries] if entries is not None else [base + "/*"]
        found = []
        for start in starts:
            level = start
            while True:
                entries_here = fs.globStatus(jvm.org.apache.hadoop.fs.Path(level))
                if entries_here is None or len(entries_here) == 0:
                    break
                copies = fs.globStatus(jvm.org.apache.hadoop.fs.Path(
                    level if level.endswith("._COPYING_") else level + "._COPYING_"))
                for st in copies or []:
                    if st.isFile():
                        found.append((st.getPath().toString(), int(st.getModificationTime()), int(st.getLen())))
                level = level + "/*"
        return found

    def _empty_statuses(self, load_paths) -> list[tuple[str, int, int]]:
        """Zero-byte files, which Spark's file sources list but never read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(load_paths)
        jvm = self.spark.sparkContext._jvm
        listed = self.spark.createDataFrame([(chunk,) for chunk in self._listed_paths(files)], "paths string").select(
            F.explode(F.split("paths", "\u0000")).alias("value"))
        read = files.select(files.metadataColumn("_metadata").file_path.alias("read"))
        fs, _ = self._fs()
        empty = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["value"])) for r in
                 listed.join(read, P.decoded_path(listed["value"]) == P.decoded_path(read["read"]), "left_anti").collect()]
        return [(p.toString(), int(fs.getFileStatus(p).getModificationTime()), 0) for p in empty if fs.exists(p)]

    def _first_level(self) -> list[tuple[str, bool]]:
        fs, path = self._fs()
        return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(path)]

    def _selected_entries(self, apps) -> list[str]:
        """First-level entries whose application matches ``apps``.

        ``apps`` is a list of application ids or a Column predicate over ``app_id``.
        Only the root itself is listed; rejected applications are never entered.
        """
        entries = self._first_level()
        if not entries:
            return []
        df = self.spark.createDataFrame(entries, "name string, is_dir boolean")
        rel = F.when(F.col("is_dir"), F.concat(F.col("name"), F.lit("/x"))).otherwise(F.col("name"))
        df = df.withColumn("app_id", P.app_id(rel))
        pred = F.col("app_id").isin(list(apps)) if isinstance(apps, (list, tuple, set, frozenset)) else apps
        return [r.name for r in df.filter(pred).select("name").collect()]

    def files(self, apps=None) -> DataFrame:
        """Listing of the kept files: path, rel_path, app_id, dt, hour, size, modified_at.

        Reads no file contents.
        """
        zone = check_time_zone(self.spark, self.time_zone)
        schema = "path string, rel_path string, size bigint, modified_at timestamp, dt string, hour string, app_id string"
        if not self.root_exists():
            return self.spark.createDataFrame([], schema)
        entries = None if apps is None else self._selected_entries(apps)
        if entries is not None and not entries:
            return self.spark.createDataFrame([], schema)
        load_paths = self._load_paths(entries)
        listed = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .load(load_paths).select("path", "length", "modificationTime"))
        others = self._copying_statuses(entries) + self._empty_statuses(load_paths)
        if others:
            extra = self.spark.createDataFrame(others, "path string, mtime_ms long, length long").select(
                "path", "length", F.timestamp_millis("mtime_ms").alias("modificationTime"))
            listed = listed.unionByName(extra)
        rel = P.relative_path(F.col("path"), self.root)
        out = listed.select(
            P.decoded_path(F.col("path")).alias("path"),
            rel.alias("rel_path"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified_at"),
        ).filter(P.is_kept(F.col("rel_path")))
        out = out.select("*", partition_dt(F.col("modified_at"), zone).alias("dt"),
                         partition_hour(F.col("modified_at"), zone).alias("hour"),
                         P.app_id(F.col("rel_path")).alias("app_id"))
        if apps is not None and not isinstance(apps, (list, tuple, set, frozenset)):
            out = out.filter(apps)
        return out

    def partitions(self, spec: dict | list | None = None, **kwargs) -> DataFrame:
        """Sorted distinct partitions ``dt=…/hour=…/app_id=…``, optionally narrowed by a spec.

        The spec names any subset of dt, hour and app_id, each at most once, with
        values compared for equality; a None value matches nothing.
        """
        pairs = list(spec.items()) if isinstance(spec, dict) else list(spec or [])
        pairs += list(kwargs.items())
        validate_partition_spec(pairs)
        listing = self.files()
        for name, value in pairs:
            listing = listing.filter(F.col(name) == F.lit(value)) if value is not None else listing.filter(F.lit(False))
        return partition_strings(listing)

    def _load_paths(self, entries: list[str] | None) -> list[str] | str:
        if entries is None:
            return self.root
        base = self.root.rstrip("/")
        return [base + "/" + S.escape_glob(e) for e in entries]

    # ------------------------------------------------------------------ reading
    def _merged_options(self, per_read: dict) -> dict:
        """Table options overlaid with per-read ones (keys case-insensitive).

        A read may restate the root, format, inference flag or schema, but not change them.
        """
        opts = dict(self.options)
        for key, value in _lower_keys(per_read).items():
            if key in _FIXED:
                name, attribute = _FIXED[key]
                same = S.normal_setting(name, value) == S.normal_setting(name, getattr(self, attribute))
                if not same:
                    raise S.LogTableError(f"option {key} is fixed by the table and cannot change per read")
                continue
            opts[key] = value
        return opts

    def _reader_options(self, opts: dict) -> dict:
        return {k: v for k, v in opts.items() if k not in (_ZONE_OPTION,)}

    def _empty(self, lineage) -> DataFrame:
        fields = list(self.data_schema.fields) + [StructField(c, StringType(), False) for c in S.PARTITION_COLUMNS]
        df = self.spark.createDataFrame([], StructType(fields))
        if lineage:
            df = df.select("*", F.lit(None).cast("string").alias("source_path"),
                           F.lit(None).cast("bigint").alias("block_start"),
                           F.lit(None).cast("bigint").alias("block_length"),
                           F.lit(None).cast("timestamp").alias("file_modified_at"),
                           F.lit(None).cast("bigint").alias("split_start"))
            if lineage == "rows":
                df = df.withColumn("scan_order", F.lit(None).cast("bigint"))
        return df

    def read(self, apps=None, lineage: bool | str = False, containing: list[str] | None = None,
             **options) -> DataFrame:
        """Read the logs as a DataFrame: data columns, then dt, hour and app_id.

        ``apps`` (a list of ids or a predicate on ``app_id``) narrows the directory
        listing itself; for TFile logs, ``withKeys=True`` adds each entry's ``key``.
        ``lineage=True`` adds ``source_path`` (relative to the root),
        ``block_start`` and ``block_length`` (0 and the file's size: each file counts as one
        block), the file's ``file_modified_at`` and the ``split_start`` of the part of the file that
        Spark read the row in; ``lineage="rows"`` also adds ``scan_order``, which grows
        with a row's position in its split, so ``(split_start, scan_order)`` orders a
        file's rows. (``scan_order`` is not deterministic across re-planning, so Spark
        cannot reuse shuffles of plans that carry it; ask for it only when needed.)
        ``containing`` lets a read of JSON lines skip, before they are parsed, those that hold none of the given
        texts; it saves time where a filter drops their records anyway.
        Other keyword arguments are reader options for this read only.
        """
        opts = self._merged_options(options)
        zone = check_time_zone(self.spark, opts.get(_ZONE_OPTION, self.time_zone))
        schema = self.data_schema
        if not self.root_exists():
            return self._empty(lineage)
        entries = None if apps is None else self._selected_entries(apps)
        if entries is not None and not entries:
            return self._empty(lineage)
        reader_opts = self._reader_options(opts)
        load_paths = self._load_paths(entries)
        if self.format == "tfile":
            keys = _is_true(reader_opts.pop("withkeys", "false"))
            frame = read_tfile_frame(self.spark, load_paths, reader_opts, with_keys=keys)
            data_cols = ["key", "value"] if keys else ["value"]
        else:
            frame, data_cols = self._native_frame(load_paths, schema, reader_opts, entries, containing)
        return self._finish(frame, data_cols, zone, lineage, apps)

    def _scan(self, spark: SparkSession, load_paths, schema: StructType, opts: dict) -> DataFrame:
        """Data columns (for JSON read by lines: ``_line``) and file columns of the files that Spark's readers can open."""
        fmt = self.format
        as_lines = fmt == "json" and wholefile.reads_json_exactly(opts, schema)
        data_cols = [f.name for f in schema.fields]
        reader = spark.read.format("text" if as_lines else fmt).options(**(_io_options(opts) if as_lines else opts))
        reader = reader.option("recursiveFileLookup", "true")
        own_breaks = fmt == "text" and not _is_true(opts.get("wholetext", "false")) and "linesep" not in opts
        if own_breaks:
            reader = reader.option("lineSep", "\n")  # by default a lone carriage return would end a line, too
        native = reader.schema("_line STRING" if as_lines else schema).load(load_paths)
        md = native.metadataColumn("_metadata")
        cols = [native[f"`{c}`"].alias(c) for c in (["_line"] if as_lines else data_cols)]
        if own_breaks:
            cols = [F.regexp_replace(native[f"`{c}`"], "\r\\z", "").alias(c) for c in data_cols]
        meta = [md.file_path.alias("_file_path"), md.file_modification_time.alias("_mtime"),
                md.file_size.alias("_size"), md.file_block_start.alias("_block_start"),
                md.file_block_length.alias("_block_length")]
        if fmt == "csv" and str(opts.get("mode", "")).upper() == "DROPMALFORMED":
            # Judge malformed records on every declared column, whatever a query selects:
            # an always-true filter over all columns keeps them in the scan, so CSV column
            # pruning cannot hide a short row or an unparsable field.
            native = native.filter(F.xxhash64(*[native[f"`{c}`"] for c in data_cols]) >= F.lit(-(1 << 63)))
        return native.filter(~_spark_framed(md.file_name)).select(*cols, *meta)

    def _native_frame(self, load_paths, schema: StructType, opts: dict, entries, containing=None):
        fmt = self.format
        data_cols = [f.name for f in schema.fields]
        whole_file = (_is_true(opts.get("wholetext", "false")) and fmt == "text") or _is_true(opts.get("multiline", "false"))
        frame = self._scan(self.spark, load_paths, schema, opts)
        suffixes = self._listed_suffixes(frame)
        if not whole_file:
            unsplit = wholefile.needs_whole_read(F.col("_file_path"))
            frame = frame.filter(~unsplit)
            if ".zstd" in suffixes:
                frame = frame.unionByName(self._scan(wholefile.unsplit_session(self.spark), load_paths, schema,
                                                     {"pathglobfilter": "*.zstd"} | opts).filter(unsplit))
        if fmt == "json" and wholefile.reads_json_exactly(opts, schema):
            frame = wholefile.json_rows(frame, schema, opts, _META_COLUMNS, containing)
        if suffixes & _FRAMED_SUFFIXES and not _is_true(opts.get("ignorecorruptfiles", "false")):
            frame = frame.unionByName(self._unreadable_files(load_paths, schema, opts))
        if whole_file and fmt == "text":
            empty = self._empty_statuses(load_paths)
            if empty:
                found = self.spark.createDataFrame(empty, "_file_path string, mtime_ms long, _size long")
                frame = frame.unionByName(found.select(
                    F.lit("").alias(data_cols[0]), "_file_path", F.timestamp_millis("mtime_ms").alias("_mtime"), "_size",
                    F.lit(0).cast("long").alias("_block_start"), F.col("_size").alias("_block_length")))
        copies = self._copying_statuses(entries)
        if copies:
            cfiles = wholefile.read_copying_files(self.spark, copies).select(
                "content", F.col("file_path").alias("_file_path"), F.col("file_modification_time").alias("_mtime"),
                F.col("file_size").alias("_size"), F.col("file_block_start").alias("_block_start"),
                F.col("file_block_length").alias("_block_length"))
            if whole_file and fmt == "text":
                crow = cfiles.select(F.col("content").alias(data_cols[0]), *_META_COLUMNS)
            else:
                crow = wholefile.parse_lines(cfiles, fmt, schema, opts, _META_COLUMNS, containing)
            frame = frame.unionByName(crow)
        return frame, data_cols

    def _listed_paths(self, df: DataFrame) -> Iterator[str]:
        """Paths that a scan's index listed, without a second listing.

        They cross from the JVM as strings of up to ``_LIST_CHUNK`` paths joined by NUL, not one call per file.
        """
        files = df._jdf.inputFiles()
        join = self.spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
        return (join("\u0000", files[start:start + _LIST_CHUNK]) for start in range(0, len(files), _LIST_CHUNK))

    def _listed_suffixes(self, df: DataFrame) -> set[str]:
        """Suffixes of the files that a scan's index listed."""
        return {os.path.splitext(p)[1] for paths in self._listed_paths(df) for p in paths.split("\u0000")}

    def _unreadable_files(self, load_paths, schema: StructType, opts: dict) -> DataFrame:
        """Kept files in Spark's own LZ4/Snappy/LZF event-log framing, as rows that fail when read.

        Hadoop's codecs of those suffixes cannot read Spark's framing (LZ4 even makes
        them allocate a huge buffer), so their contents are never opened. A read that
        prunes these files by application, date or hour does not meet the failure.
        """
        files = (self.spark.read.format("binaryFile").options(**_io_options(opts))
                 .option("recursiveFileLookup", "true").load(load_paths))
        md = files.metadataColumn("_metadata")
        message = F.concat(F.lit("cannot read Spark-framed compressed log file (use ignoreCorruptFiles to skip it): "),
                           files["path"])
        base = P.relative_path(md.file_path, self.root)
        return files.filter(_spark_framed(md.file_name) & P.is_kept(base)).filter(F.raise_error(message).isNull()).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
            md.file_path.alias("_file_path"), md.file_modification_time.alias("_mtime"), md.file_size.alias("_size"),
            md.file_block_start.alias("_block_start"), md.file_block_length.alias("_block_length"))

    def _finish(self, frame: DataFrame, data_cols: list[str], zone: str, lineage, apps) -> DataFrame:
        rel = P.relative_path(F.col("_file_path"), self.root)
        out = frame.filter(P.is_kept(rel))
        cols = [F.col(f"`{c}`") for c in data_cols] + [
            partition_dt(F.col("_mtime"), zone).alias("dt"),
            partition_hour(F.col("_mtime"), zone).alias("hour"),
            P.app_id(rel).alias("app_id"),
        ]
        if lineage:
            cols += [rel.alias("source_path"), F.lit(0).cast("bigint").alias("block_start"),
                     F.col("_size").cast("bigint").alias("block_length"),
                     F.col("_mtime").alias("file_modified_at"),
                     F.col("_block_start").cast("bigint").alias("split_start")]
            if lineage == "rows":
                cols.append(F.monotonically_increasing_id().alias("scan_order"))
        out = out.select(*cols)
        if apps is not None and not isinstance(apps, (list, tuple, set, frozenset)):
            out = out.filter(apps)
        return out

    def read_in_flight(self, lineage: bool | str = False) -> DataFrame:
        """Rows of the in-flight copies (``*._COPYING_``) only, in the shape of ``read()``.

        Spark's file stream source never lists such files; incremental jobs add them
        with this read.
        """
        zone = check_time_zone(self.spark, self.time_zone)
        schema = self.data_schema
        copies = self._copying_statuses(None) if self.root_exists() and self.format != "tfile" else []
        if not copies:
            return self._empty(lineage)
        opts = self._reader_options(dict(self.options))
        data_cols = [f.name for f in schema.fields]
        cfiles = wholefile.read_copying_files(self.spark, copies).select(
            "content", F.col("file_path").alias("_file_path"), F.col("file_modification_time").alias("_mtime"),
            F.col("file_size").alias("_size"), F.col("file_block_start").alias("_block_start"),
            F.col("file_block_length").alias("_block_length"))
        frame = wholefile.parse_lines(cfiles, self.format, schema, opts, _META_COLUMNS)
        return self._finish(frame, data_cols, zone, lineage, None)

    # ------------------------------------------------------------------ SQL
    def register(self, name: str, **options) -> DataFrame:
        """Expose the logs to SQL as a read-only temporary view named ``name``."""
        df = self.read(**options)
        df.createOrReplaceTempView(name)
        return df


def _io_options(opts: dict) -> dict:
    keep = ("ignorecorruptfiles", "ignoremissingfiles", "pathglobfilter", "modifiedbefore", "modifiedafter")
    return {k: v for k, v in opts.items() if k in keep or "." in k}


def _spark_framed(file_name) -> Column:
    """Files compressed with Spark's own event-log framing (by suffix)."""
    return reduce(Column.__or__, [file_name.endswith(s) for s in sorted(_FRAMED_SUFFIXES)])


def validate_partition_spec(pairs: list) -> None:
    """Reject unknown or repeated partition names in a spec."""
    seen = set()
    for name, _ in pairs:
        if name not in S.PARTITION_COLUMNS:
            raise S.LogTableError(f"unknown partition column in spec: {name!r}")
        if name in seen:
            raise S.LogTableError(f"partition column repeated in spec: {name!r}")
        seen.add(name)


def partition_strings(listing: DataFrame) -> DataFrame:
    """Sorted distinct ``dt=…/hour=…/app_id=…`` strings of a file listing."""
    parts = listing.select("dt", "hour", "app_id").distinct()
    return parts.orderBy("dt", "hour", "app_id").select(
        F.concat(F.lit("dt="), "dt", F.lit("/hour="), "hour", F.lit("/app_id="), "app_id").alias("partition"))
