"""I/O for declared input tables, output directories, databases and plain files."""
