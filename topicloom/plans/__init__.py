"""End-to-end jobs that read input tables or directories and persist their output."""
