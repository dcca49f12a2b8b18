"""Table schemas, readers and distributed generators."""
