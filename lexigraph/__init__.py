"""lexigraph: text and graph analytics on Spark DataFrames.

Word frequencies over tables, files and streams; PageRank, traversals and
component analysis over directed graphs; and the readers, writers and jobs
around them.  Every operator is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
