"""I/O for table folders and text files, and the store that commits multiple tables atomically."""
