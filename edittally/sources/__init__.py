"""Sources and sinks: text files in, tab-separated text out."""

from edittally.sources.lines import read_lines, read_table
from edittally.sources.tally import parse_count_lines, read_counts, tally_status
from edittally.sources.tsv import write_tsv

__all__ = [
    "parse_count_lines",
    "read_counts",
    "read_lines",
    "read_table",
    "tally_status",
    "write_tsv",
]
