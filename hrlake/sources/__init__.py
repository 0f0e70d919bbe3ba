"""Table, stream and file-folder reads and writes with declared schemas."""
