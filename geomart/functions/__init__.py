"""Column expressions shared by the jobs: text normalisation, cell parsing, JSON paths."""
