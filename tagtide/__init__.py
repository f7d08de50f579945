"""Hashtag, follower and trend analytics for large collections of posts, built on PySpark."""
