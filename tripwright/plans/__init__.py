"""Compositions of operators into whole jobs: the warehouse build and incremental merges."""
