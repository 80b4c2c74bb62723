"""The fixed layout of an export line. Fields are found by position, never by header name."""

# The sixteen fields of a well-formed line, in order.
FIELD_NAMES = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_removed",
    "description",
)

VIDEO_ID = FIELD_NAMES.index("video_id")
TRENDING_DATE = FIELD_NAMES.index("trending_date")
CHANNEL_TITLE = FIELD_NAMES.index("channel_title")
PUBLISH_TIME = FIELD_NAMES.index("publish_time")
VIEWS = FIELD_NAMES.index("views")
LIKES = FIELD_NAMES.index("likes")
VIDEO_REMOVED = FIELD_NAMES.index("video_removed")

HEADER = ",".join(FIELD_NAMES)

# Lines with this prefix are headers, which normalisation leaves unchanged.
HEADER_PREFIX = "video_id,"

# Placeholder used in reports for a missing channel, market or category.
UNKNOWN = "UNKNOWN"
