"""I/O for shared storage, tables, landing files and text files."""
