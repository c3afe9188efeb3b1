"""DataFrame-to-DataFrame operators: word counts, graph algorithms and iteration helpers."""
