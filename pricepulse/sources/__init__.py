"""Scans and sinks: stored tables, landed tick files, model snapshots, outputs."""
