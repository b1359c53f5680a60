"""Articles that editors might edit next, learnt from who edited what.

Two articles are similar if many users edited both.  Every user contributes a bounded, hashed sample
of their articles to that count, so the account of a program that edits everything adds no more
pairs than a busy person does, and the work grows with the number of users.

Pairs of articles are many times as many as edits.  They are therefore never moved as rows: a user's
articles travel as one array to each of them and are paired where they are counted, and the
similar articles of each article travel to its users as arrays as well.  Numbers stand for articles
in between, in the order of their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edittally.operators.ordering import top_k_with_ties
from edittally.session import Scratch

#: Edited articles per task.  Each grows to tens of rows there, which Spark can't tell from the bytes it moves.
PAIRS_PER_TASK = 50_000


def recommend_articles(edits: DataFrame, k: int = 10, most_articles: int = 50, neighbours: int = 30) -> DataFrame:
    """``user_id, rank, article_id, score``: up to ``k`` articles per user that they haven't edited.

    ``edits`` has ``user_id`` and ``article_id``; repeated edits count once.  An article's score adds up
    its similarity (cosine, over users) to the user's articles.  At most ``most_articles`` articles of
    a user are compared, and each article suggests its ``neighbours`` most similar ones.  Where that
    finds too few, the articles with most editors follow, with scores near 0.
    """
    scratch = Scratch(edits.sparkSession, "recommendations")
    pairs = edits.where("user_id is not null and article_id is not null").select("user_id", "article_id").distinct()
    by_user = Window.partitionBy("user_id")
    by_hash = by_user.orderBy(F.xxhash64("user_id", "article_id"), "article_id")
    unsampled = F.greatest(F.count(F.lit(1)).over(by_user) - most_articles, F.lit(0))
    pairs = scratch.save("pairs", pairs.select("*", F.row_number().over(by_hash).alias("n"), unsampled.alias("unsampled")))
    sampled = F.col("n") <= most_articles
    articles = pairs.groupBy("article_id").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(sampled).cast("int").alias("editors"))
    articles = scratch.save("articles", articles.orderBy("article_id").withColumn("article", F.monotonically_increasing_id()))
    numbered = pairs.join(articles, "article_id").select("user_id", "unsampled", "n", "article", "editors")
    pairs = scratch.save("numbered pairs", numbered)
    scratch.drop("pairs")
    sample = pairs.where(sampled)
    tasks = 1 + pairs.count() // PAIRS_PER_TASK

    similar = scratch.save("similar", _similar_articles(sample, neighbours, tasks))
    user = ["user_id", "unsampled"]
    suggested = sample.join(similar, "article").select(*user, "editors", "near")
    # Popular articles have their rank instead of editors; the user's own ones have no count and are left out.
    popular = top_k_with_ties(articles.select("article", "cnt"), "article", 2 * k).orderBy("rank", "article").limit(2 * k)
    listed = popular.agg(F.collect_list(_near("article", F.lit(0), "rank"))).scalar()
    common = sample.where("n = 1").select(*user, F.lit(None).cast("int"), listed)
    own = sample.select(*user, "editors", F.array(_near("article", F.lit(None), F.lit(None))))
    rows = suggested.union(common).union(own).repartition(tasks, "user_id").select(*user, "editors", F.inline("near"))
    similarity = F.when(F.col("editors").isNull(), 1e-6 / F.col("others")).otherwise(_similarity())
    scores = rows.groupBy(*user, F.col("other").alias("article")).agg(F.sum(similarity).alias("score"), F.bool_or(F.col("both").isNull()).alias("own"))
    best = by_user.orderBy(F.desc("score"), "article")
    # As many more as the user has articles outside the sample, which are only left out now.
    first = scores.where("not own").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + F.col("unsampled"))
    new = first.join(pairs.where(~sampled), ["user_id", "article"], "left_anti")
    ranked = new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(articles, "article").select("user_id", "rank", "article_id", "score")


def _near(other, both, others) -> Column:
    """One entry of a list of articles: the article, users in common and editors."""
    columns = zip(("other", "both", "others"), (other, both, others), ("long", "int", "int"))
    return F.struct(*((F.col(c) if isinstance(c, str) else c).cast(kind).alias(name) for name, c, kind in columns))


def _similarity() -> Column:
    # Two users more than there are: a single shared editor says little about rare articles.
    return F.col("both") / F.sqrt((F.col("editors").cast("long") + 2) * (F.col("others").cast("long") + 2))


def _similar_articles(sample: DataFrame, neighbours: int, tasks: int) -> DataFrame:
    """``article, near``: the most similar articles of each, from ``user_id, article, editors``."""
    lists = sample.groupBy("user_id").agg(F.collect_list(F.struct(F.col("article").alias("other"), F.col("editors").alias("others"))).alias("list"))
    lists = lists.where(F.size("list") > 1).select(F.col("list.other").alias("other"), F.col("list.others").alias("others"))
    zipped = F.arrays_zip("other", "others")
    sent = lists.select("other", "others", F.inline(zipped).alias("article", "editors")).repartition(tasks, "article")
    together = sent.select("article", "editors", F.inline(zipped)).where("article <> other")
    counted = together.groupBy("article", "editors", "other", "others").agg(F.count(F.lit(1)).alias("both"))
    closest = Window.partitionBy("article").orderBy(F.desc("similarity"), "other")
    best = counted.withColumn("similarity", _similarity()).withColumn("n", F.row_number().over(closest)).where(F.col("n") <= neighbours)
    return best.groupBy("article").agg(F.collect_list(_near("other", "both", "others")).alias("near"))
