"""Batch write jobs: building and updating the graph, publishing messages and exporting."""
