"""Structured Streaming jobs: continuous import of delivered files and running dashboards."""
