"""Jobs: whole pipelines from the input tables to written tables and reports."""
