"""Block-structured rating text: a `product_id:` header owns the data lines below it.

A line's header can sit many input splits earlier, and files are large, so a window over a
whole file would put each file on one task. Instead, the header lines alone are put in order:
each owns the lines up to the next one. Files are cut into small chunks of line numbers, and a
line looks for its header among the few that own a part of its chunk. Lines are never sorted.

Headers never carry from one file to another. Files are told apart by `file_path` where the
lines have it, since delivery folders repeat file names, and by `file_name` otherwise. The
result does not depend on chunk size, split size or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelake.functions.text import strip_blanks

DEFAULT_CHUNK_LINES = 1 << 7


def _prepared(lines: DataFrame, chunk_lines: int) -> DataFrame:
    return lines.select(
        F.col("file_path" if "file_path" in lines.columns else "file_name").alias("_file"),
        "file_name",
        "line_no",
        "line",
        F.col("line").contains(":").alias("_head"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("_chunk"),
    )


def _output(tagged: DataFrame, product_id) -> DataFrame:
    return tagged.select(
        F.col("_file").alias("source"),
        "file_name",
        "line_no",
        "line",
        product_id.alias("product_id"),
        "fields",
    )


def tag_block_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Non-empty, non-header lines with the product id of the header above them in their file.

    Output columns: source (what tells the file apart), file_name, line_no, line (raw),
    product_id (NULL for an orphan line with no header above it), fields (the line split on ',',
    blanks around them kept).
    """
    x = _prepared(lines, chunk_lines)
    # A fixed number of tasks: adaptive execution would join their small, well compressed parts into
    # a few. Lines are split before they are dealt out, else each use of a field would split them again.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = x.where(~F.col("_head") & (strip_blanks("line") != "")).drop("_head").withColumn("fields", F.split("line", ","))
    data = data.repartition(tasks, "_file", "_chunk")

    product = strip_blanks(F.substring_index("line", ":", 1))
    heads = x.where("_head").groupBy("_file", F.col("line_no").alias("_from")).agg(F.max(product).alias("_id"))
    ends = x.groupBy("_file").agg(F.max("line_no").alias("_end"))
    following = F.lead("_from").over(Window.partitionBy("_file").orderBy("_from"))
    owned = heads.withColumn("_next", following).join(ends, "_file").withColumn("_to", F.coalesce(F.col("_next") - 1, "_end"))
    chunk = lambda line_no: F.floor(F.col(line_no) / F.lit(chunk_lines))
    owned = owned.select("_file", "_from", "_to", "_id", F.explode(F.sequence(chunk("_from"), chunk("_to"))).alias("_chunk"))

    d, o = data.alias("d"), owned.hint("shuffle_hash").alias("o")
    same_chunk = (F.col("d._file") == F.col("o._file")) & (F.col("d._chunk") == F.col("o._chunk"))
    tagged = d.join(o, same_chunk & F.col("d.line_no").between(F.col("o._from"), F.col("o._to")), "left")
    return _output(tagged.select("d.*", "o._id"), F.col("_id"))


def _field(i: int) -> Column:
    return strip_blanks(F.col("fields")[i])


def delivery_folder(source: Column) -> Column:
    """The name of the folder that holds a file, from the file's path as Spark reports it."""
    name = F.substring_index(F.substring_index(source, "/", -2), "/", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def block_ratings(tagged: DataFrame, *extra: Column | str) -> DataFrame:
    """Accepted data lines as bronze ratings: `extra`, then four text columns, each field stripped."""
    ok = tagged.where(F.col("product_id").isNotNull() & (F.size("fields") == 3))
    return ok.select(
        *extra,
        "product_id",
        _field(0).alias("customer_id"),
        _field(1).alias("star_rating"),
        _field(2).alias("review_date"),
    )


def _reason() -> Column:
    return F.when(F.col("product_id").isNull(), "orphan").when(F.size("fields") != 3, "field_count")


def block_rejects(tagged: DataFrame, file: Column | str = "file_name") -> DataFrame:
    """Rejected data lines: 'orphan' with no header above in the file, else 'field_count'."""
    return tagged.select(file, "line_no", "line", _reason().alias("reason")).where(F.col("reason").isNotNull())


def parsed_lines(tagged: DataFrame) -> DataFrame:
    """All data lines in one table: those of `block_ratings` without, those of `block_rejects` with a reason.

    Accepted lines have the four rating columns, rejected ones file_name, line_no and line.
    """
    rejected = _reason().isNotNull()
    fields = [F.when(~rejected, strip_blanks(F.get("fields", i))).alias(n) for i, n in enumerate(("customer_id", "star_rating", "review_date"))]
    origin = [F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "line_no", "line")]
    return tagged.select("product_id", *fields, *origin, _reason().alias("reason"))
