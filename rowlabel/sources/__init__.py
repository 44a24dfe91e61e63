"""Sources and sinks: files, catalog tables, named bindings, the config table."""

from .config_table import (config_from_table, config_rows, conditions_from_table, rules_from_table,
                           save_config, scenarios_frame)
from .readers import Source, bind_sources, scan_csv, scan_file, scan_parquet, scan_table
from .writers import save_table, write_csv, write_frame, write_parquet

__all__ = ["Source", "bind_sources", "config_from_table", "config_rows", "conditions_from_table",
           "rules_from_table", "save_config", "save_table", "scan_file",
           "scan_table", "scenarios_frame", "write_csv", "write_frame", "write_parquet"]
