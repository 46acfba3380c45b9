"""Readers for raw formats and the table sinks."""

from panelkit.sources.files import scan_csv, scan_csv_columns, scan_manifest
from panelkit.sources.fixed_width import (AGENCY_RECORD_LAYOUT, decode_latin1, parse_agency_lines,
                                          raw_lines, scan_fixed_width, scan_lines, slice_fields, sum_repeated_fields)
from panelkit.sources.payloads import (is_json_number, is_truthy, json_header_table, json_measure,
                                       json_records, json_unwrap)
from panelkit.sources.report_grid import scan_report_grid
from panelkit.sources.sinks import write_by_period, write_table
from panelkit.sources.tables import read_table

__all__ = ["scan_csv", "scan_csv_columns", "scan_manifest", "AGENCY_RECORD_LAYOUT", "decode_latin1",
           "parse_agency_lines", "raw_lines", "scan_fixed_width", "scan_lines", "slice_fields", "sum_repeated_fields",
           "is_json_number", "is_truthy", "json_header_table", "json_measure", "json_records", "json_unwrap",
           "scan_report_grid", "write_by_period", "write_table", "read_table"]
