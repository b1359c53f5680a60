"""Runnable jobs and named queries over a directory of tables."""
