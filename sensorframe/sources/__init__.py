"""Data sources and sinks: input tables and files, and the stores that the jobs maintain."""
