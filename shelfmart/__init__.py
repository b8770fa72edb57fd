"""shelfmart: a Spark-native warehouse and analytics library for book catalog,
tag, rating and reading-activity data.

Raw exports are loaded into a validated star schema (books, users, tags, the
book-tag bridge, ratings and want-to-read facts), delivered delta batches are
merged in order, and the analytics (rankings, rollups, percentiles, cohorts,
co-readership, graph scores, search) run as DataFrame plans over those tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
