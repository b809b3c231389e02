"""Removing lines that many sites share.

A line is boilerplate if it stands on many different sites, however often one
site repeats it.  The spread of each line is a HyperLogLog sketch of its sites,
which merges inside Spark's aggregation, so a line on every page costs one small
sketch per task.  Where the estimate is too close to the limit to decide, the
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import keep

# Sketches of 2**12 registers err by about 1.6 %; three times that is too close to call.
SKETCH_BITS = 12
MARGIN = 0.05


def spread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """The ``line`` values of ``lines`` (columns ``line`` and ``site``) that stand on
    at least ``least_sites`` different sites."""
    close = max(1.0, MARGIN * least_sites)
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
              .select("line", F.hll_sketch_estimate("sites").alias("sites"))
              .filter(F.col("sites") >= least_sites - close))
    near = spread.filter(F.col("sites") <= least_sites + close)
    exact = (lines.join(near.select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count_distinct("site").alias("sites"))
             .filter(F.col("sites") >= least_sites))
    return spread.filter(F.col("sites") > least_sites + close).unionByName(exact).select("line")


def drop_spread_lines(df: DataFrame, least_sites: int = 5, id_column: str = "doc_id",
                      text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``df`` with the lines that stand on ``least_sites`` or more sites removed from
    its text, and ``removed_lines``, how many.

    A text made of such lines for more than half of its characters may be a copy of
    a whole document.  So that one copy survives, each shared line of such texts
    stays in the smallest id that holds it.  NULL texts stay NULL, empty lines stay,
    and a NULL site counts as no site.
    """
    own = [c for c in df.columns if c != "removed_lines"]
    split = F.split(text_column, "\n")
    line = F.xxhash64(F.col("text_line"))
    lines = (df.select(F.col(id_column).alias("id"), F.col(site_column).cast("string").alias("site"),
                       F.explode(F.array_distinct(split)).alias("text_line"))
             .filter(F.trim("text_line") != "").select("id", "site", line.alias("line")))
    shared = spread_lines(lines.select("line", "site"), least_sites)
    marked = keep(lines.join(shared, "line").groupBy("id")
                  .agg(F.collect_set("line").alias("shared_lines")))

    def without(text: Column, lines: str) -> Column:
        return F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(F.col(lines), F.xxhash64(x)))

    copied = (df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(marked, "id")
              .filter(2 * F.length(F.array_join(without(F.col("text"), "shared_lines"), "\n")) < F.length("text"))
              .select(F.explode("shared_lines").alias("line")).distinct())
    first = (marked.select("id", F.explode("shared_lines").alias("line")).groupBy("line").agg(F.min("id").alias("id"))
             .join(copied, "line", "left_semi").groupBy("id").agg(F.collect_set("line").alias("first_lines")))
    dropped = marked.join(first, "id", "left").select("id", F.when(
        F.col("first_lines").isNull(), F.col("shared_lines"))
        .otherwise(F.array_except("shared_lines", "first_lines")).alias("dropped_lines"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(id_column).alias("id"))
    text = F.col(f"row.`{text_column}`")
    rows = rows.join(dropped, "id", "left").withColumn(
        "left", F.when(F.col("dropped_lines").isNotNull(), without(text, "dropped_lines")))
    cut = F.array_join("left", "\n")
    removed = F.col("left").isNotNull()
    return rows.select(
        *[F.when(removed, cut).otherwise(text).alias(c) if c == text_column else F.col(f"row.`{c}`") for c in own],
        F.when(removed, F.size(F.split(text, "\n")) - F.size("left")).otherwise(0).alias("removed_lines"))
