"""The host inventory as a wide-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.sources.tables import read_table
from cairn.sources.widecolumn import put_cells, scan_column, to_cells

HOST_COLUMNS = [("identity", "mac", "mac"), ("tenancy", "vlans", "vlan_list"), ("tenancy", "count", "vlan_count")]


def host_cells(hosts: DataFrame) -> DataFrame:
    """identity:mac, tenancy:vlans (ascending ids joined by ',') and tenancy:count per host."""
    text = hosts.select(
        "host",
        "mac",
        F.array_join(F.transform(F.sort_array("vlans"), lambda v: v.cast("string")), ",").alias("vlan_list"),
        F.size("vlans").cast("string").alias("vlan_count"),
    )
    return to_cells(text, "host", HOST_COLUMNS)


def run_wide_column_put(spark, data_dir, output=None):
    """Put every host's cells into the keyed cell table at ``output`` (a scratch table if absent)."""
    cells = host_cells(read_table(spark, data_dir, "hosts"))
    return put_cells(spark, output or scratch_path(spark, "host-cells"), cells)


def run_wide_column_scan(spark, data_dir, output=None):
    """Put the hosts' cells, then scan identity:mac; with ``output``, the cell table goes to
    ``output``/cells and the scan to ``output``/scan."""
    cells = run_wide_column_put(spark, data_dir, f"{output}/cells" if output else None)
    result = scan_column(cells, "identity", "mac", "mac")
    if output:
        result.write.mode("errorifexists").parquet(f"{output}/scan")
    return result


WIDE_COLUMN_PUT_SQL = """
SELECT host AS row_key, 'identity' AS family, 'mac' AS qualifier, mac AS value FROM hosts WHERE mac IS NOT NULL
UNION ALL SELECT host, 'tenancy', 'vlans', array_to_string(list_transform(list_sort(vlans), lambda v: v::VARCHAR), ',') FROM hosts
UNION ALL SELECT host, 'tenancy', 'count', len(vlans)::VARCHAR FROM hosts
"""

WIDE_COLUMN_SCAN_SQL = "SELECT host AS row_key, mac FROM hosts WHERE mac IS NOT NULL"
