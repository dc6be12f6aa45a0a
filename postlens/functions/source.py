"""Client classification of a post from its `source` field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client classes, tested in this order on the whole source text (markup
# included): a case-insensitive "android", a case-insensitive "iphone", the
# case-sensitive "Web Client", else the catch-all label "Otros".
ANDROID = "Android"
IPHONE = "iPhone"
WEB_CLIENT = "Web Client"
OTHER = "Otros"
CLIENT_CLASSES = [ANDROID, IPHONE, WEB_CLIENT, OTHER]


def classify_source(source: Column) -> Column:
    lowered = F.lower(source)
    return (
        F.when(lowered.contains("android"), F.lit(ANDROID))
        .when(lowered.contains("iphone"), F.lit(IPHONE))
        .when(source.contains("Web Client"), F.lit(WEB_CLIENT))
        .otherwise(F.lit(OTHER))
    )
