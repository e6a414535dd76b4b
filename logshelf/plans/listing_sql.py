"""Reference SQL (DuckDB dialect) for the listing reports, over tables registered as views.

Each constant states in plain SQL what the matching function in ``listing`` returns,
so tests can compare the Spark answer with an independent one.
"""

from __future__ import annotations

# Listed files with the keep rule, application id and UTC partitions, as a CTE.
LISTED_FILES_CTE = r"""
WITH f AS (
  SELECT file_id, root_dir, rel_path, modified_at, damage,
         strpos(rel_path, '/') = 0 AS flat,
         split_part(rel_path, '/', 1) AS top,
         regexp_extract(rel_path, '[^/]*$') AS leaf
  FROM log_files
), k AS (
  SELECT *,
         NOT regexp_matches(rel_path, '(^|/)[._]|\.inprogress(/|$)')
           AND (flat OR NOT starts_with(top, 'eventlog_v2_') OR starts_with(leaf, 'events_')) AS kept,
         regexp_replace(CASE WHEN flat THEN regexp_replace(rel_path, '\.(lz4|snappy|zstd|lzf|gz|bz2)$', '')
                             ELSE top END, '^eventlog_v2_', '') AS app_id,
         strftime(timezone('UTC', modified_at), '%Y-%m-%d') AS dt,
         strftime(timezone('UTC', modified_at), '%H') AS hour
  FROM f
)
"""

KEPT_FILES_SQL = LISTED_FILES_CTE + "SELECT file_id, kept FROM k"

FLAT_FILE_APPS_SQL = LISTED_FILES_CTE + "SELECT file_id, root_dir, rel_path, app_id FROM k WHERE kept AND flat"

APP_DIR_FILES_SQL = LISTED_FILES_CTE + (
    "SELECT file_id, root_dir, rel_path, app_id FROM k "
    "WHERE kept AND NOT flat AND NOT starts_with(top, 'eventlog_v2_')")

ROLLING_LOG_FILES_SQL = LISTED_FILES_CTE + (
    "SELECT file_id, rel_path, app_id, kept FROM k WHERE NOT flat AND starts_with(top, 'eventlog_v2_')")

UTC_FILE_PARTITIONS_SQL = LISTED_FILES_CTE + "SELECT file_id, dt, hour FROM k WHERE kept"

EVENT_LOG_PARTITIONS_SQL = LISTED_FILES_CTE + (
    "SELECT DISTINCT 'dt=' || dt || '/hour=' || hour || '/app_id=' || app_id AS partition FROM k "
    "WHERE kept AND root_dir = '/data/logs/spark-events' ORDER BY 1")

HOT_APP_PARTITIONS_SQL = LISTED_FILES_CTE + (
    "SELECT DISTINCT 'dt=' || dt || '/hour=' || hour || '/app_id=' || app_id AS partition FROM k "
    "WHERE kept AND root_dir = '/data/logs/spark-events' AND app_id = 'application_1787900000000_0001' ORDER BY 1")

LOG_VOLUME_SQL = LISTED_FILES_CTE + r"""
, lines AS (
  SELECT file_id, count(*) AS n FROM json_lines GROUP BY file_id
  UNION ALL
  SELECT file_id, count(*) AS n FROM text_lines GROUP BY file_id
)
SELECT root_dir, dt, hour, app_id, count(*) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM k LEFT JOIN lines USING (file_id)
WHERE kept AND damage IS NULL AND NOT regexp_matches(rel_path, '\.(lz4|snappy)$')
  AND root_dir IN ('/data/logs/spark-events', '/data/logs/service-json', '/data/logs/gateway-csv',
                   '/data/logs/worker-text')
GROUP BY ALL
"""

ORACLES = {
    "discover_completed_only": KEPT_FILES_SQL,
    "discover_flat_files": FLAT_FILE_APPS_SQL,
    "discover_app_dirs": APP_DIR_FILES_SQL,
    "discover_rolling_logs": ROLLING_LOG_FILES_SQL,
    "partition_time": UTC_FILE_PARTITIONS_SQL,
    "list_partitions": EVENT_LOG_PARTITIONS_SQL,
    "list_partitions_spec": HOT_APP_PARTITIONS_SQL,
    "log_volume_by_partition": LOG_VOLUME_SQL,
}
