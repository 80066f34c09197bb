"""End-to-end batch jobs that read files or tables, apply the operators and write the results."""
