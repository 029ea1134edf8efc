"""reelrank: vote-weighted ranking and quality jobs for a film and television catalog on Spark.

The catalog arrives as tab-separated dump lines (titles, ratings, crew, people and daily rating
dumps).  Every job in this package is a DataFrame transformation built from Spark's own
functions, so Catalyst plans the whole pipeline and no table data passes through Python
except in the few operators that are documented to use Arrow-batched pandas code.
"""

__all__ = ["schemas", "session"]
