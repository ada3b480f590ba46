"""End-to-end jobs that write to the data lake. Each is safe to interrupt and rerun."""
