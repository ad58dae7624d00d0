"""Incremental forms of the jobs: feeds read as streams of landed files."""
