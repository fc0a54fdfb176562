"""Table-level jobs: each takes a :class:`gradebook.sources.Tables` bundle and
parameters and returns a lazy DataFrame."""
