"""End-to-end jobs and the table-folder entry point for every report."""
