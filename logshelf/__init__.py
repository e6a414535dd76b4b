"""logshelf: directories of application logs as Spark tables, with Spark event-log analyses."""

from logshelf.sources.table import LogTable

__all__ = ["LogTable"]
