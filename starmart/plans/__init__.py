"""Resumable multi-table jobs: consolidation, warehouse build and publishing."""
