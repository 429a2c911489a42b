"""What the pipeline computes: ingestion, catalog access, presentation tables, reports, refreshes.

Every function here maps DataFrames (or paths) to DataFrames; none reads a fixed location.
"""
