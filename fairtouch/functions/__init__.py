"""Column expressions for channels, paths, times and credit, and their SQL equivalents."""
