"""Data schemas of log tables: declared, inferred or the default ``value STRING``.

Precedence: a non-blank declared DDL schema (JSON and CSV only), then inference from a
bounded sample of files when asked, then ``value STRING``. The three partition columns
``dt``, ``hour`` and ``app_id`` are appended by the table and may not appear in the data
schema in any letter case.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType, DataType, DoubleType, IntegralType, LongType, NullType, NumericType, StringType, StructField, StructType)

FORMATS = ("json", "csv", "text", "tfile")
SCHEMA_FORMATS = ("json", "csv")
PARTITION_COLUMNS = ("dt", "hour", "app_id")
DEFAULT_SCHEMA = StructType([StructField("value", StringType(), True)])
# Number of files read to infer a schema, unless a table sets its own.
INFERENCE_SAMPLE_FILES = 100


class LogTableError(ValueError):
    """A log table description or a read of it is invalid."""


def normalize_format(fmt: str | None) -> str:
    name = (fmt or "json").strip().lower() if isinstance(fmt, str) or fmt is None else ""
    if name not in FORMATS:
        raise LogTableError(f"unsupported log file format: {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def is_blank(ddl: str | None) -> bool:
    return ddl is None or ddl.strip() == ""


def parse_ddl(ddl: str) -> StructType:
    """Parse a Spark DDL schema string, raising ``LogTableError`` when it is not valid."""
    try:
        schema = StructType.fromDDL(ddl)
    except Exception as exc:
        raise LogTableError(f"invalid schema DDL: {ddl!r}") from exc
    if not isinstance(schema, StructType):
        raise LogTableError(f"schema DDL is not a struct: {ddl!r}")
    return schema


#: Settings fixed by a table, in the order in which conflicts are reported. A read may restate them, but not change them.
FIXED_SETTINGS = ("logDir", "fileFormat", "inferSchema", "schema")


def normal_setting(name: str, value: str | bool | None) -> str:
    """A fixed setting in a form that is equal exactly if it means the same.

    The log directory counts exactly, the format in any letter case, a null inference flag as false, and a schema by what it
    declares: a blank one is none.
    """
    if name == "schema":
        return "" if is_blank(value) else parse_ddl(value).json()
    if name == "inferSchema":
        return str(value or False).strip().lower()
    return normalize_format(value) if name == "fileFormat" else str(value)


def reserved_fields(schema: StructType) -> list[str]:
    """Names of top-level fields that clash with the partition columns."""
    return [f.name for f in schema.fields if f.name.lower() in PARTITION_COLUMNS]


def check_no_reserved(schema: StructType) -> StructType:
    clash = reserved_fields(schema)
    if clash:
        raise LogTableError(
            "data schema uses reserved partition column name(s): " + ", ".join(clash)
        )
    return schema


def declared_schema(fmt: str, ddl: str | None) -> StructType | None:
    """Validated declared schema, or None when the DDL is blank."""
    if is_blank(ddl):
        return None
    if fmt not in SCHEMA_FORMATS:
        raise LogTableError(f"a schema cannot be declared for {fmt} logs")
    return check_no_reserved(parse_ddl(ddl))


def infer_from_paths(spark: SparkSession, fmt: str, paths: list[str], options: dict) -> StructType:
    """Infer a schema from explicit file paths with Spark's own JSON or CSV inference.

    Field names in JSON are case-sensitive, so inference runs case-sensitively (it is
    an eager job, finished before this returns) and then rejects partition-column
    clashes by name, and fields that differ only in letter case, with a clear error.
    """
    if not paths:
        return DEFAULT_SCHEMA
    reader = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("inferSchema", "true")
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        schema = reader.load(paths).schema
    finally:
        spark.conf.set(key, before)
    return check_inferred(schema)


def check_inferred(schema: StructType) -> StructType:
    """Validate an inferred data schema (reserved names, case-only duplicates)."""
    if not schema.fields:
        return DEFAULT_SCHEMA
    check_no_reserved(schema)
    seen: dict[str, str] = {}
    dupes = []
    for f in schema.fields:
        low = f.name.lower()
        if low in seen:
            dupes.append(f"{seen[low]}/{f.name}")
        seen.setdefault(low, f.name)
    if dupes:
        raise LogTableError("inferred fields differ only in letter case: " + ", ".join(dupes)
                            + "; declare a schema instead")
    return schema


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so that an explicit path matches only itself."""
    out = []
    for ch in path:
        if ch in "\\[]{}*?":
            out.append("\\")
        out.append(ch)
    return "".join(out)


def widest_type(a: DataType, b: DataType) -> DataType:
    """The type that holds values of both: numbers widen, structs and arrays merge, other conflicts are text."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        types = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            types[f.name] = widest_type(types[f.name], f.dataType) if f.name in types else f.dataType
        return StructType([StructField(name, kind) for name, kind in types.items()])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(widest_type(a.elementType, b.elementType))
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        whole = isinstance(a, IntegralType) and isinstance(b, IntegralType)
        return LongType() if whole else DoubleType()
    return StringType()
