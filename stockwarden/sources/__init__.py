"""Table definitions and I/O for feeds, lake storage and the catalog."""
