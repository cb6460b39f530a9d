"""Read and write the warehouse as text files, catalog tables and database tables.

Readers take a DataFrame of lines with the columns `file_name`, `line_no` and `line`. It can come
from a landing table, from a folder via `lines.read_lines`, or from a stream.
"""
