"""Groups of texts that say the same in slightly other words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.functions.words import words_in
from mailledger.operators.common import linked_groups
from mailledger.session import staged_table


def near_wordings(texts: DataFrame, similarity: float = 0.7) -> DataFrame:
    """Each distinct ``text`` with its ``wording``, the same for texts linked by near ones.

    Two texts are near if the sets of their words share at least ``similarity`` of their union (Jaccard);
    order, repeats and signs don't matter.  ``wording`` is the least word set of the group, as text.
    Texts without words form one group.  NULL texts are left out.

    Near sets must share a word among the rarest few of each, so only those words are joined on.
    """
    spark = texts.sparkSession
    words = F.array_sort(F.array_distinct(words_in(F.col("text"))))
    sets = staged_table(spark, texts.filter("text IS NOT NULL").select("text").distinct().withColumn("words", words), "wordings")
    distinct = sets.select("words").distinct().withColumn("wording", F.array_join("words", " "))
    single = distinct.select("wording", F.explode("words").alias("word"))
    ranked = single.join(single.groupBy("word").agg(F.count(F.lit(1)).alias("_texts")), "word").groupBy("wording").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_texts", "word"))), lambda w: w["word"]).alias("words")
    )
    # The small term keeps a product such as 0.7 * 10 from being rounded up to one word more.
    rarest = F.expr(f"slice(words, 1, size(words) - int(ceil(size(words) * {similarity}D - 1e-9)) + 1)")
    keyed = ranked.select("wording", "words", F.explode(rarest).alias("word"))
    other = keyed.select(F.col("wording").alias("other"), F.col("words").alias("others"), "word")
    shared = F.size(F.array_intersect("words", "others"))
    near = keyed.join(other, "word").filter(F.col("wording") < F.col("other")).filter(
        shared >= similarity * (F.size("words") + F.size("others") - shared) - 1e-9
    )
    links = near.select(F.col("other").alias("member"), F.col("wording").alias("via")).distinct()
    alone = distinct.select(F.col("wording").alias("member"), F.col("wording").alias("via"))
    groups = linked_groups(links.unionAll(alone))
    return sets.withColumn("member", F.array_join("words", " ")).join(groups, "member").select("text", F.col("label").alias("wording"))
