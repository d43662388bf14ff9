"""Batch jobs that read their sources, apply the operators and write the results to a target directory."""
