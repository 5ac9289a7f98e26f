"""Batch jobs that apply the operators to a workspace's tables. All are safe to rerun."""
