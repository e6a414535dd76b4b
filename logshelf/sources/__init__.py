"""Log directories as tables: the scan, schemas, special file formats and the catalog."""
