"""Marts, reports, data checks and the refresh pipeline."""
