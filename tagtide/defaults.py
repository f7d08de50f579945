"""Default settings shared across analyses."""

# Minimum occurrences for a hashtag to count as popular, and the number of tags in the hashtag report.
POPULAR_MIN_COUNT = 1000
TOP_TAGS = 500

# Top-N limits for the two account rankings used by the follower report.
TOP_GAINERS = 1000
TOP_ACTIVE = 1000

# JSON key of the verified flag in raw posts.
VERIFIED_KEY = "verified"

# Hashtag and country tracked by the trend report.
TRACKED_TAG = "Vote"
TRACKED_TEXT = f"#{TRACKED_TAG}"
TRACKED_COUNTRY = "US"

# Number of preceding rows in a rolling-average window, in addition to the current row.
PRECEDING_ROWS = 7

# Minimum number of posts in which two hashtags must co-occur to get an edge in the hashtag graph.
MIN_SHARED_POSTS = 3

# A raw corpus consists of the files part-00000.json to part-00030.json. Any suffix may follow the shard
# number, such as the job id appended by Spark's writer.
SHARD_PREFIX = "part-"
SHARD_SUFFIX = "*.json"
SHARD_COUNT = 31
