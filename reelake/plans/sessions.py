"""Active spells of reviewers: ratings separated by long pauses, in batch or as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelake.schemas import RATED_DAYS, REVIEWER_SESSIONS
from reelake.streaming.sinks import read_batches, write_batch

PAUSE_DAYS = 30
ROWS_PER_TASK = 250_000
_REVIEWER = ["company", "customer_id"]


def rated_days(ratings: DataFrame) -> DataFrame:
    """(company, customer_id, review_date, product_id, n): ratings of a reviewer by day and product.

    Ratings without a customer or a date are left out.
    """
    known = ratings.where("customer_id IS NOT NULL AND review_date IS NOT NULL")
    return known.groupBy(*_REVIEWER, "review_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def sessions_of(days: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """The sessions of `rated_days` rows: rating days at most `pause_days` apart belong together.

    Each session has its first and last day, its ratings with repeats and its distinct products.
    A reviewer's days are dealt to one task and put in order there once; sessions and their
    products are then found where the days lie, without another shuffle.
    """
    in_order = Window.partitionBy(*_REVIEWER).orderBy("review_date")
    pause = F.date_diff("review_date", F.lag("review_date").over(in_order))
    opens = F.when(pause.isNull() | (pause > pause_days), F.col("review_date"))
    started = days.withColumn("opens", opens).withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order))
    products = started.groupBy(*_REVIEWER, "session_start", "product_id").agg(F.max("review_date").alias("last"), F.sum("n").alias("n"))
    return products.groupBy(*_REVIEWER, "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("rating_count"), F.count("product_id").alias("products_rated")
    ).select(*REVIEWER_SESSIONS.names)


def reviewer_sessions(ratings: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """The sessions of all reviewers in `ratings`."""
    return sessions_of(rated_days(ratings), pause_days)


def start_reviewer_sessions(
    ratings: DataFrame, root: str, checkpoint: str, pause_days: int = PAUSE_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Keeps the sessions below `root` current as rating files arrive, in any order.

    Each micro-batch stores its ratings by day and then works out anew the sessions of the
    reviewers it holds. So a late rating can lengthen a session or join two, whatever its age.
    A batch that is replayed after a stop replaces what it wrote before. The number of tasks grows
    with the stored days, so that none needs more memory as they add up.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(rated_days(batch), f"{root}/days", batch_id)
        days = read_batches(spark, f"{root}/days", RATED_DAYS, keep_batch_id=True).where(F.col("batch_id") <= batch_id)
        touched = days.where(F.col("batch_id") == batch_id).select(*_REVIEWER).distinct()
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), days.count() // ROWS_PER_TASK + 1)
        # Reviewers are distinct, so this keeps each day once. A semi join would move ahead of the
        # repartition, which adaptive execution could then join to a few large tasks.
        so_far = days.repartition(tasks, *_REVIEWER).join(touched.hint("shuffle_hash"), _REVIEWER)
        write_batch(sessions_of(so_far, pause_days), f"{root}/sessions", batch_id)

    stream = ratings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")
    return stream.start()


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions that `start_reviewer_sessions` keeps: those of each reviewer's latest batch."""
    sessions = read_batches(spark, f"{root}/sessions", REVIEWER_SESSIONS, keep_batch_id=True)
    latest = sessions.groupBy(*_REVIEWER).agg(F.max("batch_id").alias("batch_id"))
    return sessions.join(latest, [*_REVIEWER, "batch_id"], "left_semi").select(*REVIEWER_SESSIONS.names)


REVIEWER_SESSIONS_SQL = """
WITH rated AS (SELECT * FROM ratings WHERE customer_id IS NOT NULL AND review_date IS NOT NULL),
marked AS (
  SELECT *, coalesce(review_date - lag(review_date) OVER w > 30, true) AS opens
  FROM rated WINDOW w AS (PARTITION BY company, customer_id ORDER BY review_date)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY company, customer_id ORDER BY review_date ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
-- body
SELECT company, customer_id, min(review_date) AS session_start, max(review_date) AS session_end,
       count(*) AS rating_count, count(DISTINCT product_id) AS products_rated
FROM numbered GROUP BY company, customer_id, session
"""
