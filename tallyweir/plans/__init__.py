"""End-to-end batch jobs that chain operators and store their results in a workspace."""
