"""Reading and writing tables: files, catalog tables, databases and text drops."""
