"""Column expressions for the layout of a log directory.

A log directory holds one entry per application directly under its root: either a
single file (``<app>[.codec]``) or a directory read to any depth. Rolling Spark event
logs live in ``eventlog_v2_<app>/`` directories, where only ``events_*`` files hold
events. Everything here is a built-in Spark expression over a relative path string,
so the same rules apply to a file listing table, to Spark's ``_metadata`` column and
to a ``binaryFile`` listing, and Catalyst can evaluate them per file to skip files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codec suffixes removed (at most one) from a file lying directly under the root.
CODEC_SUFFIXES = (".lz4", ".snappy", ".zstd", ".lzf", ".gz", ".bz2")

ROLLING_DIR_PREFIX = "eventlog_v2_"
ROLLING_FILE_PREFIX = "events_"

_CODEC_SUFFIX_RE = "(" + "|".join(re.escape(s) for s in CODEC_SUFFIXES) + ")$"
# A path segment that hides its subtree: starts with '.' or '_', or is unfinished.
_HIDDEN_SEGMENT_RE = r"(^|/)[._]|\.inprogress(/|$)"


def top_segment(rel: Column) -> Column:
    """First '/'-segment of a relative path: the application entry under the root."""
    return F.substring_index(rel, "/", 1)


def leaf_segment(rel: Column) -> Column:
    """Last '/'-segment of a relative path: the file name."""
    return F.substring_index(rel, "/", -1)


def is_flat(rel: Column) -> Column:
    """True for a file directly under the root."""
    return ~rel.contains("/")


def is_kept(rel: Column) -> Column:
    """Whether the engine reads the file at ``rel``.

    A file is skipped when any segment of its path starts with '.' or '_' or ends in
    '.inprogress', and, inside a rolling ``eventlog_v2_`` directory, when its name
    does not start with ``events_``. Compaction (``.compact``) and in-flight copy
    (``._COPYING_``) files are kept; comparisons are case-sensitive.
    """
    visible = ~rel.rlike(_HIDDEN_SEGMENT_RE)
    rolling = (~is_flat(rel)) & top_segment(rel).startswith(ROLLING_DIR_PREFIX)
    event_file = leaf_segment(rel).startswith(ROLLING_FILE_PREFIX)
    return visible & (~rolling | event_file)


def app_id(rel: Column) -> Column:
    """Application id of the file at ``rel``.

    A flat file loses one codec suffix, then a leading ``eventlog_v2_``; a directory
    keeps its name whole apart from that prefix (``dir.gz`` stays ``dir.gz``).
    """
    flat_name = F.regexp_replace(rel, _CODEC_SUFFIX_RE, "")
    name = F.when(is_flat(rel), flat_name).otherwise(top_segment(rel))
    return F.regexp_replace(name, "^" + ROLLING_DIR_PREFIX, "")


def app_id_of_entry(entry: Column) -> Column:
    """Application id of a first-level entry name, whatever it is a file or a directory.

    Used when only the first segment is known, for example when narrowing a listing
    to chosen applications: codec suffixes are stripped as for a flat file.
    """
    return F.regexp_replace(F.regexp_replace(entry, _CODEC_SUFFIX_RE, ""), "^" + ROLLING_DIR_PREFIX, "")


def root_path_string(root: str) -> str:
    """Absolute path of a root as it appears in Spark's decoded file paths.

    A local path is made absolute; a URI keeps only its path part.
    """
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(.*)$", root)
    path = m.group(2) if m else os.path.abspath(root)
    path = path.rstrip("/")
    return path or "/"


def decoded_path(file_path: Column) -> Column:
    """Plain path from Spark's URL-encoded ``_metadata.file_path``, without scheme."""
    no_scheme = F.regexp_replace(file_path, r"^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.regexp_replace(no_scheme, r"\+", "%2B"))


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a file below ``root``, '/'-separated and not URL-encoded."""
    base = root_path_string(root)
    prefix_len = len(base) + (0 if base.endswith("/") else 1)
    return F.substring(decoded_path(file_path), prefix_len + 1, 1 << 30)
