"""Catalog views that expose the latest committed version of each mart to SQL clients."""

from __future__ import annotations

from datetime import date
from os.path import commonprefix

from martwright.storage.files import escape_glob
from martwright.storage.snapshot import Snapshot, group_scan_paths
from martwright.tables import MART_TABLES, Table

# Name of the manifest note that stores the catalog namespace for a warehouse's views. If unset, it has no views.
CATALOG_NAMESPACE = "catalog_namespace"


def view_name(namespace: str, mart: Table) -> str:
    return f"{namespace}.{mart.name.removeprefix('dm_')}"


def refresh_views(snapshot: Snapshot) -> None:
    """Point the views at the marts' current folders. Until then they serve the previous version, whose files remain."""
    namespace = snapshot.note(CATALOG_NAMESPACE)
    snapshot.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for mart in MART_TABLES:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in mart.columns.items()
        )
        scans = group_scan_paths(snapshot.folders(mart))
        queries = [
            _build_scan_sql(mart, paths, replaced) for paths, replaced in scans
        ] or [f"SELECT {null_columns} WHERE false"]
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name(namespace, mart)} AS {' UNION ALL '.join(queries)}"
        )


def _build_scan_sql(mart: Table, paths: list[str], replaced: set[date]) -> str:
    """Build a SELECT that reads the given folders in a single scan, excluding replaced periods."""
    patterns = [escape_glob(path) for path in paths]
    parent = commonprefix(patterns).rpartition("/")[0] + "/"
    path_glob = f"{parent}{{{','.join(pattern.removeprefix(parent) for pattern in patterns)}}}".replace(
        "`", "``"
    )
    period_literals = ", ".join(f"DATE'{period}'" for period in sorted(replaced))
    where_clause = (
        f" WHERE {mart.period} NOT IN ({period_literals})" if replaced else ""
    )
    return f"SELECT {', '.join(mart.columns)} FROM parquet.`{path_glob}`{where_clause}"
