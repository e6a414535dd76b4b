"""Whole-file reads that Spark's line-splitting file sources cannot do safely.

Two kinds of log files take this route:

* ``.zstd`` files of any size. Spark decodes concatenated Zstd frames but treats such
  files as splittable, and the later splits fail to seek (or, with
  ``ignoreCorruptFiles``, silently lose rows). ``unsplit_session`` reads each of them in one
  task from start to end, line by line, so memory doesn't grow with their size.
* In-flight copies (``*._COPYING_``), which Spark's file index never lists.

An in-flight copy becomes one row of content, which is split into lines and parsed with the
same JSON or CSV parser (``from_json``/``from_csv``) as the native scan, so both routes
give the same rows. A file on this route is held in memory whole by one task, which
suits rolled event-log segments (Spark rolls them at 128 MiB by default).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from logshelf.sources.schema import escape_glob

# Line terminators of JSON and CSV files (LF, CR and CRLF), and of plain text.
LINE_BREAK_RE = "\r\n|\r|\n"
TEXT_BREAK_RE = "\r\n|\n"
_CORRUPT = "_corrupt_line"


def needs_whole_read(file_name: Column) -> Column:
    """Whether a file's compression allows no splits although Spark would split it."""
    return file_name.endswith(".zstd")


def unsplit_session(spark: SparkSession) -> SparkSession:
    """A session whose file scans never split a file; its frames can be combined with those of ``spark``."""
    session = spark.newSession()
    # A part of a scan is full at this size, and opening a file counts for as much: each file gets a part of its own.
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(key, str(1 << 50))
    return session


def content_lines(content: Column, breaks: str = LINE_BREAK_RE) -> Column:
    """A file's lines, without terminators, as an array of strings.

    As with Hadoop's line reader, a final terminator adds no empty line (``\\z`` is the
    very end of the text; ``$`` would also match before a last line break).
    """
    trimmed = F.regexp_replace(content, f"({breaks})\\z", "")
    # Most files have no carriage returns, and parting them at one character is several times faster.
    body = F.when(content.endswith("\n"), F.substring(content, F.lit(1), F.char_length(content) - 1)).otherwise(content)
    return (F.when(content == "", F.array().cast("array<string>"))
            .when(~content.contains("\r"), F.split(body, "\n")).otherwise(F.split(trimmed, breaks)))


def parse_lines(files: DataFrame, fmt: str, schema: StructType, options: dict,
                keep: list[str], containing: list[str] | None = None) -> DataFrame:
    """Turn one-row-per-file ``content`` into the rows a native scan would give.

    ``files`` has a ``content`` string column and the columns named in ``keep``,
    which are carried onto every row. Blank lines are skipped for JSON and CSV, and a
    CSV header is the first non-blank line of each file, as in Spark's own readers.
    """
    lines = content_lines(F.col("content"), TEXT_BREAK_RE if fmt == "text" else LINE_BREAK_RE)
    if fmt == "text":
        return files.select(F.explode(lines).alias(schema.fields[0].name), *keep)
    if fmt == "json" and reads_json_exactly(options, schema):
        return json_rows(files.select(F.explode(lines).alias("_line"), *keep), schema, options, keep, containing)
    records = F.filter(lines, lambda line: ~line.rlike(r"^\s*$"))
    # The parsing functions know no DROPMALFORMED mode, so they mark malformed lines for a filter.
    drop = str(next((v for k, v in options.items() if k.lower() == "mode"), "")).upper() == "DROPMALFORMED"
    if drop:
        options = {k: v for k, v in options.items() if k.lower() != "mode"} | {"columnNameOfCorruptRecord": _CORRUPT}
        schema = StructType(schema.fields).add(_CORRUPT, "string")
    if fmt == "json":
        opts = {k: v for k, v in options.items() if k.lower() not in ("multiline", "wholetext")}
        parsed = F.from_json(F.col("_line"), schema, opts)
    elif fmt == "csv":
        if str(options.get("header", "false")).lower() == "true":
            records = F.slice(records, 2, 1 << 30)
        opts = {k: v for k, v in options.items()
                if k.lower() not in ("header", "inferschema", "mode", "multiline", "enforceschema")}
        parsed = F.from_csv(F.col("_line"), _ddl(schema), opts)
    else:
        raise ValueError(f"whole-file route does not parse {fmt}")
    rows = files.select(F.explode(records).alias("_line"), *keep)
    parsed_rows = rows.select(parsed.alias("_r"), *keep)
    if drop:
        return parsed_rows.filter(F.col(f"_r.{_CORRUPT}").isNull()).select("_r.*", *keep).drop(_CORRUPT)
    return parsed_rows.select("_r.*", *keep)


def reads_json_exactly(options: dict, schema: StructType) -> bool:
    """Whether ``json_rows`` can stand for Spark's JSON reader: no other parser mode, no column for malformed text."""
    opts = {k.lower(): str(v) for k, v in options.items()}
    corrupt = opts.get("columnnameofcorruptrecord", "_corrupt_record")
    special = _is_set(opts, "multiline") or {"encoding", "charset", "linesep"} & opts.keys()
    return not special and opts.get("mode", "PERMISSIVE").upper() == "PERMISSIVE" and corrupt not in schema.fieldNames()


def _is_set(opts: dict, name: str) -> bool:
    return opts.get(name, "false").strip().lower() == "true"


def json_rows(lines: DataFrame, schema: StructType, options: dict, keep: list[str], containing: list[str] | None = None) -> DataFrame:
    """One row of the schema's fields for each non-blank ``_line``, plus the columns named in ``keep``.

    A line that is not exactly one JSON object gives nulls. Spark's JSON reader also takes an object with text behind it,
    and makes several rows of an array. So a line is parsed as the only element of an array; behind it stands the line's hash,
    which is lost if anything in the line ends the array early. With ``containing``, lines that hold none of these
    texts are left out before they are parsed.
    """
    line, mark = F.col("_line"), F.xxhash64("_line")
    lines = lines.filter(~line.rlike(r"^\s*$"))
    if containing:
        lines = lines.filter(reduce(Column.__or__, [line.contains(text) for text in containing]))
    shape = StructType([StructField("records", ArrayType(schema)), StructField("mark", LongType())])
    opts = {"mode": "PERMISSIVE"} | {k: v for k, v in options.items() if k.lower() not in ("mode", "multiline", "wholetext")}
    text = F.concat(F.lit('{"records":['), line, F.lit('],"mark":'), mark.cast("string"), F.lit("}"))
    parsed = lines.select(F.from_json(text, shape, opts).alias("_parsed"), mark.alias("_mark"),
                          F.ltrim(line).startswith("{").alias("_object"), *keep)
    one = F.col("_object") & (F.col("_parsed.mark") == F.col("_mark")) & (F.size("_parsed.records") == 1)
    nothing = F.array(F.lit(None).cast(schema))
    # Spark moves no filter below a generator, so each line is parsed once.
    return parsed.select(F.inline(F.when(one, F.col("_parsed.records")).otherwise(nothing)), *keep)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def read_copying_files(spark: SparkSession, statuses: list[tuple[str, int, int]]) -> DataFrame:
    """One row per in-flight copy: path, modification time, size and text content.

    ``statuses`` holds (qualified path, modification time in ms, size) triples. Spark's
    file sources refuse these names, so the content comes from Hadoop's whole-file
    input format, which reads each file in one task; the few statuses travel with the
    task code, so no join is needed.
    """
    schema = "file_path string, mtime_ms long, file_size long, content string"
    if statuses:
        meta = {p: (m, n) for p, m, n in statuses}
        pairs = spark.sparkContext.wholeTextFiles(",".join(escape_glob(p) for p, _, _ in statuses))
        files = spark.createDataFrame(
            pairs.map(lambda kv: (kv[0], meta.get(kv[0], (None, None))[0], meta.get(kv[0], (None, None))[1], kv[1])),
            schema)
    else:
        files = spark.createDataFrame([], schema)
    return files.select(
        "file_path",
        F.timestamp_millis("mtime_ms").alias("file_modification_time"),
        "file_size",
        F.lit(0).cast("long").alias("file_block_start"),
        F.col("file_size").alias("file_block_length"),
        "content",
    )
