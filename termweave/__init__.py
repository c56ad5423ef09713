"""termweave: a Spark-native engine that indexes wiki dumps and revision feeds.

It cuts XML dump files into page records, scores every (page, term) by TF-IDF,
labels each page with its three most characteristic words, builds a keyword
index from those labels and answers keyword searches and page fetches in bulk.
Every step is a DataFrame transformation, so the same code runs on a laptop and
on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
