"""How favourably people write about each product, learnt from the signs that they put into their posts.

Posts with only favourable or only unfavourable emoji and emoticons are the
labels.  The signs are taken out of the text, so the model has to learn which
words go with them, and can judge the many posts without any sign.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.operators.analytics import by_topic
from postlens.sinks.scratch import Scratch

FAVOURABLE = r"[👍😀😁😃😄😊😍🙌🎉💯✨🚀🔥❤]|[:;=]-?[)D](?!\w)"
UNFAVOURABLE = r"[👎😠😡😞😢😭😤💔🙃🤔🤬🤮]|[:=]-?[(](?!\w)"

#: Words are hashed to so many features.
FEATURES = 1 << 18

#: One in so many labelled texts is held out to measure the model.
SPLITS = 5

_RESULT = "day date, topic string, posts bigint, favourable_share double, low double, high double, accuracy double"


def with_words(posts: DataFrame) -> DataFrame:
    """Add `words` without any sign, and `label`: 1, 0 or null if the signs do not say."""
    good, bad = F.col("text").rlike(FAVOURABLE), F.col("text").rlike(UNFAVOURABLE)
    plain = F.regexp_replace("text", f"{FAVOURABLE}|{UNFAVOURABLE}", " ")
    return posts.withColumns(
        {"words": F.array_distinct(tokens(plain)), "label": F.when(good & ~bad, 1.0).when(bad & ~good, 0.0)}
    )


def topic_sentiment(posts: DataFrame) -> DataFrame:
    """One row for each UTC day and topic: posts, the share of favourable ones and its 95 % interval.

    `accuracy` is the model's balanced accuracy on texts that it did not learn
    from; near 0.5 the shares mean nothing.  Equal texts count once in learning
    and are on one side of the split.  Without labels of both kinds there is no
    model and no row.
    """
    words = with_words(posts)
    known = words.where("label IS NOT NULL AND size(words) > 0").groupBy("words").agg(F.avg("label").alias("mean"))
    known = known.where("mean != 0.5").select("words", F.round("mean").alias("label"))
    # Stored, as it is read three times and each time would take the signs out of all posts again.
    known = Scratch(posts.sparkSession, "sentiment").keep("known", known)
    held_out = F.pmod(F.xxhash64("words"), F.lit(SPLITS)) == 0
    sizes = {r.label: r["count"] for r in known.where(~held_out).groupBy("label").count().collect()}
    if len(sizes) < 2:
        return posts.sparkSession.createDataFrame([], _RESULT)
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
    learnt = hashing.transform(known.where(~held_out).withColumn("weight", weight))
    model = LogisticRegression(weightCol="weight", regParam=0.02, maxIter=40).fit(learnt)

    favourable = vector_to_array("probability")[1] >= 0.5
    judged = model.transform(hashing.transform(known.where(held_out))).groupBy("label")
    accuracy = judged.agg(F.avg((favourable == (F.col("label") == 1)).cast("double")).alias("right")).agg(F.avg("right")).first()[0]
    scored = model.transform(hashing.transform(words.select("text", "topics", "date", "words"))).withColumn("favourable", favourable)
    days = by_topic(scored.withColumn("day", F.to_date(F.substring("date", 1, 10))), "day", "favourable")
    counts = days.groupBy("day", "topic").agg(F.count("*").alias("posts"), F.avg(F.col("favourable").cast("double")).alias("favourable_share"))
    # Wilson's interval, which also holds for few posts.
    n, share, z = F.col("posts"), F.col("favourable_share"), 1.96
    middle = (share + z * z / (2 * n)) / (1 + z * z / n)
    reach = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return counts.select("day", "topic", "posts", "favourable_share", (middle - reach).alias("low"), (middle + reach).alias("high"), F.lit(accuracy).alias("accuracy"))
