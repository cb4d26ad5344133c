"""Entity schemas and their defaults.

A user is a channel: ``authorChannelId``, ``subscriberId`` and ``userId`` all
hold channel ids.  Times named ``publishedAt`` are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

VIDEO_DDL = (
    "id string, channelId string, title string, description string, duration bigint, "
    "tags array<string>, viewCount bigint, likeCount bigint, dislikeCount bigint, "
    "commentCount bigint, disabledComments boolean, defaultAudioLanguage string, "
    "defaultLanguage string, publishedAt bigint"
)
COMMENT_DDL = (
    "id string, text string, videoId string, authorChannelId string, authorChannelUrl string, "
    "authorDisplayName string, likeCount bigint, publishedAt bigint, parentID string"
)
CHANNEL_DDL = (
    "id string, title string, description string, country string, verified boolean, "
    "likedVideosPlaylistId string, viewCount bigint, subscriberCount bigint, "
    "hiddensubscribercount boolean, videoCount bigint, publishedAt bigint"
)
SUBSCRIPTION_DDL = "subscriberId string, channelId string, publishedAt bigint"
LIKE_DDL = "userId string, videoId string, publishedAt bigint"
LEDGER_DDL = "namespace string, id string"
MESSAGE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary"

ENTITY_DDL = {
    "video": VIDEO_DDL,
    "comment": COMMENT_DDL,
    "channel": CHANNEL_DDL,
    "subscription": SUBSCRIPTION_DDL,
    "like": LIKE_DDL,
}


def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType without a Spark session."""
    return _parse(ddl)


def _parse(ddl: str) -> T.StructType:
    simple = {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "boolean": T.BooleanType(),
        "double": T.DoubleType(),
        "binary": T.BinaryType(),
        "timestamp": T.TimestampType(),
        "date": T.DateType(),
        "array<string>": T.ArrayType(T.StringType()),
    }
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, simple[typ.strip()], True))
    return T.StructType(fields)


def columns(entity: str) -> list[str]:
    """Field names of an entity, in schema order."""
    return [f.name for f in struct_type(ENTITY_DDL[entity]).fields]


# Values the video schema gives fields a record does not carry (schema defaults).
VIDEO_DEFAULTS = {
    "duration": -1,
    "tags": [],
    "viewCount": -1,
    "likeCount": -1,
    "dislikeCount": -1,
    "commentCount": -1,
    "disabledComments": False,
    "defaultAudioLanguage": "unk",
    "defaultLanguage": "unk",
}

# Entity of each table name used by the jobs.
TABLE_ENTITY = {
    "videos": "video",
    "comments": "comment",
    "channels": "channel",
    "subscriptions": "subscription",
    "likes": "like",
}
