"""postlane: social-post stream analysis on Spark.

Statuses are filtered by tracked terms and location boxes, flattened into
compact JSON messages on a topic, archived into a keyed master table where the
latest write of a key wins, and summarised into a friend-count view that is
maintained both by a streaming job and by a batch refresh.  Everything runs as
DataFrame, Spark SQL and Structured Streaming work; see README.md.
"""

__all__ = ["schemas"]
