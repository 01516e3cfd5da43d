"""A search index over review texts, and ranked answers from it.

The index is three tables. `reviews` has each review with its words. `postings` has one row per
review and word, each file in the order of its words, so a question reads only the parts of the
files that hold its words; a common word spreads over many files. `totals` has one row: the number
of reviews and their mean length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.functions.text import words_of
from reelake.operators.ranking import top_k_per_group

QUESTIONS = ("slow and boring", "grainy dark picture", "funny classic")
WORD_PARTS = 64


def write_search_index(reviews: DataFrame, path: str) -> None:
    """Writes the index of `reviews` (with file_name and line_no) to the new folder `path`.

    Headline and body are searched. Repeated reviews are reviews of their own. Texts are split into
    words once; the postings carry a review's number alone.
    """
    spark = reviews.sparkSession
    words = F.sort_array(words_of("review_headline", "review_body")).alias("words")
    texts = reviews.select(F.monotonically_increasing_id().alias("review"), "file_name", "line_no", "review_id", "product_id", words)
    texts.write.parquet(f"{path}/reviews")
    texts = spark.read.schema(texts.schema).parquet(f"{path}/reviews")
    # Equal words are neighbours now: a word occurs from its first place up to that of the next one.
    places = F.expr("filter(sequence(1, size(words)), i -> i = 1 OR words[i - 1] <> words[i - 2])")
    counted = F.expr("transform(places, (at, n) -> struct(words[at - 1] AS word, coalesce(get(places, n + 1), size(words) + 1) - at AS times))")
    held = texts.where("size(words) > 0").withColumn("places", places)
    postings = held.select("review", F.size("words").alias("length"), F.inline(counted))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = postings.repartition(tasks, "word", F.pmod("review", F.lit(WORD_PARTS)))
    dealt.sortWithinPartitions("word", "review").write.parquet(f"{path}/postings")
    texts.agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{path}/totals")


def search_reviews(spark: SparkSession, index: str, questions: Sequence[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """For each question the `k` reviews of the index that answer it best, by BM25.

    Rare words count more, and so do words that a short review repeats. Case, order and repeats of
    a question's words don't matter. Ties go to the first file_name and line_no.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    asked = asked.select("question", F.explode(F.array_distinct(words_of("question"))).alias("word"))
    words = sorted({r.word for r in asked.collect()})
    postings = spark.read.parquet(f"{index}/postings").where(F.col("word").isin(words))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    totals = spark.read.parquet(f"{index}/totals").first()
    x = postings.join(asked.join(holding, "word"), "word")
    rarity = F.log(1 + (totals.reviews - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / (totals.mean_length or 1.0))
    scored = x.groupBy("question", "review").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    scored = scored.join(spark.read.parquet(f"{index}/reviews").drop("words"), "review")
    order = [F.desc("score"), F.col("file_name"), F.col("line_no"), F.col("review")]
    return top_k_per_group(scored, ["question"], order, k, rank="result_rank").select(
        "question", "result_rank", "file_name", "line_no", "review_id", "product_id", "score"
    )


REVIEW_SEARCH_SQL = r"""
WITH texts AS (
  SELECT file_name, line_no, review_id, product_id, row_number() OVER () AS review,
         regexp_extract_all(lower(replace(coalesce(review_headline, '') || chr(10) || coalesce(review_body, ''), '<br />', ' ')),
                            '[\p{L}\p{M}]+') AS words
  FROM review_rows
  WHERE contains(file_name, 'Video_v1_00') OR contains(file_name, 'Video_DVD_v1_00')
     OR contains(file_name, 'Digital_Video_Download_v1_00')
),
totals AS (SELECT count(*) AS reviews, avg(len(words)) AS mean_length FROM texts),
asked AS (
  SELECT DISTINCT question, unnest(string_split(question, ' ')) AS word
  FROM (VALUES ('slow and boring'), ('grainy dark picture'), ('funny classic')) AS q(question)
),
found AS (
  SELECT review, word, count(*) AS f FROM (SELECT review, unnest(words) AS word FROM texts)
  WHERE word IN (SELECT word FROM asked) GROUP BY ALL
),
holding AS (SELECT word, count(*) AS n FROM found GROUP BY word),
scored AS (
  SELECT question, review,
         round(sum(ln(1 + (reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean_length)), 6) AS score
  FROM found JOIN asked USING (word) JOIN holding USING (word) JOIN texts USING (review), totals GROUP BY ALL
),
ranked AS (
  SELECT question, CAST(row_number() OVER (PARTITION BY question ORDER BY score DESC, file_name, line_no) AS INTEGER) AS result_rank,
         file_name, line_no, review_id, product_id, score
  FROM scored JOIN texts USING (review)
)
-- body
SELECT * FROM ranked WHERE result_rank <= 10
"""
