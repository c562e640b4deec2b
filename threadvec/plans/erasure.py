"""Erasing withdrawn comments from the converted comment table, in every stored copy.

A comment is withdrawn if its latest version says so: its text or its author
is gone.  Older copies and repeated rows still hold the text, so every row
of the id is changed, and the source files that hold such rows are rewritten.

The new content is first written whole to a side folder inside the table,
which readers skip, and then put in place of the old files.  A run that stops in between loses
nothing: the next one finds the complete side folder and finishes.  Afterwards
no file holds the erased text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadvec.operators.cleaning import DELETED
from threadvec.plans.ingest import read_comments
from threadvec.session import cut_lineage, path_exists
from threadvec.sources.files import write_comment_table

REMOVED = "[removed]"
REWRITE = "_rewrite"


def withdrawn(versions: DataFrame) -> DataFrame:
    """``(id, new_body, author_gone)`` of ids whose latest versions withdraw the text, the author or both.

    Several versions are the latest if their ``retrieved_on`` is equal; then ``[deleted]`` wins over ``[removed]``.
    """
    text = F.when(F.col("body") == DELETED, 2).when(F.col("body") == REMOVED, 1).otherwise(0)
    author = F.coalesce(F.col("author") == DELETED, F.lit(False))
    latest = versions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("retrieved_on", text.alias("mark"))).alias("text"),
        F.max(F.struct("retrieved_on", author.alias("gone"))).alias("author"))
    new_body = F.when(F.col("text.mark") == 2, DELETED).when(F.col("text.mark") == 1, REMOVED)
    return (latest.select("id", new_body.alias("new_body"), F.col("author.gone").alias("author_gone"))
            .where(F.col("new_body").isNotNull() | F.col("author_gone")))


def erased(comments: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows of ``comments``, those of withdrawn ids without what was withdrawn, and whether a row ``changed``."""
    gone = F.coalesce("author_gone", F.lit(False))
    new = {"body": F.coalesce("new_body", "body"), "author": F.when(gone, DELETED).otherwise(F.col("author")),
           "author_flair_text": F.when(~gone, F.col("author_flair_text"))}
    same = [value.eqNullSafe(F.col(name)) for name, value in new.items()]
    return comments.join(marks, "id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in comments.columns], (~(same[0] & same[1] & same[2])).alias("changed"))


def finish_rewrite(spark: SparkSession, table_path: str) -> None:
    """Puts a complete rewrite in place of the source files it covers, then empties it."""
    folder = f"{table_path}/{REWRITE}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        return
    rows = spark.read.parquet(folder)
    if not rows.isEmpty():
        write_comment_table(rows, table_path, mode="overwrite")
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(folder)


def erase_withdrawn(spark: SparkSession, table_path: str, arrivals: DataFrame) -> int:
    """Erases what the table's own rows or ``arrivals`` withdraw; returns how many source files were rewritten.

    ``arrivals`` are converted rows; they are not added to the table.
    """
    finish_rewrite(spark, table_path)
    comments = read_comments(spark, table_path)
    columns = ["id", "retrieved_on", "body", "author"]
    marks = cut_lineage(withdrawn(comments.select(*columns).unionByName(arrivals.select(*columns))), "withdrawn")
    # One row per dump file, so this join is small on one side.
    files = cut_lineage(erased(comments, marks).where("changed").select("source_file").distinct(), "changed_files")
    n_files = files.count()
    if n_files:
        held = comments.join(files.withColumnRenamed("source_file", "file"), F.col("source_file").eqNullSafe(F.col("file")), "left_semi")
        erased(held, marks).drop("changed").write.mode("overwrite").parquet(f"{table_path}/{REWRITE}")
        finish_rewrite(spark, table_path)
    return n_files
