"""Readers for line tables and text files, and the text sink."""

from friendgraph.sources.files import read_friend_list_files, read_pair_count_files, read_profile_files
from friendgraph.sources.friend_lines import friend_tokens, parse_friend_lines, rejected_friend_lines
from friendgraph.sources.pair_counts import parse_saved_pair_counts
from friendgraph.sources.profile_lines import parse_profile_lines, rejected_profile_lines
from friendgraph.sources.tables import load_table, read_line_files, table_path
from friendgraph.sources.text_sink import read_lines, write_lines

__all__ = [
    "friend_tokens",
    "load_table",
    "parse_friend_lines",
    "parse_profile_lines",
    "parse_saved_pair_counts",
    "read_friend_list_files",
    "read_line_files",
    "read_lines",
    "read_pair_count_files",
    "read_profile_files",
    "rejected_friend_lines",
    "rejected_profile_lines",
    "table_path",
    "write_lines",
]
