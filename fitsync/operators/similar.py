"""Exact similarity self-join for strings within an edit distance of one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    left,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from fitsync.operators.joins import lookup_join
from fitsync.session import materialize


def find_pairs_within_one_edit(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    id_col: str,
    tile_size: int = 1000,
) -> DataFrame:
    """Return all row pairs with equal ``block_cols`` and at most one edit between their texts.

    The result has ``first`` and ``second``, structs of the remaining columns with the smaller
    ``id_col`` first, and ``edits``. Rows with a null blocking column or text are excluded.

    There is no cross join within a block. Distinct strings are joined on a shared pattern that
    implies an edit distance of one, so the cost scales only with the input and output sizes. Rows
    with the same string are salted into tiles of about ``tile_size`` by ``tile_size`` to limit skew.
    """
    row_struct = struct(
        [name for name in df.columns if name not in (*block_cols, text_col)]
    )
    records = materialize(
        df.dropna(subset=[*block_cols, text_col]).select(
            struct(*block_cols).alias("block"),
            col(text_col).alias("text"),
            row_struct.alias("row"),
        )
    )
    spellings = records.groupBy("block", "text").agg(count("*").alias("rows"))
    spellings = spellings.select("block", struct("text", "rows").alias("spelling"))
    exact_matches = spellings.filter("spelling.rows > 1").selectExpr(
        "block", "spelling a", "spelling b"
    )
    matches = materialize(exact_matches.unionByName(_find_single_edit_pairs(spellings)))

    def build_salted_side(side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            ceil(col(f"{s}.rows") / tile_size) for s in (side, other_side)
        )
        side_matches = matches.withColumn("text", col(f"{side}.text"))
        return records.join(side_matches, ["block", "text"]).select(
            "block",
            "a",
            "b",
            (pmod(xxhash64(f"row.{id_col}"), num_tiles) + 1).alias(f"tile_{side}"),
            explode(sequence(lit(1), num_other_tiles)).alias(f"tile_{other_side}"),
            col("row").alias(f"row_{side}"),
        )

    is_ordered = col(f"row_a.{id_col}") < col(f"row_b.{id_col}")
    texts_differ = col("a.text") != col("b.text")
    row_a, row_b = col("row_a"), col("row_b")
    return (
        build_salted_side("a", "b")
        .join(build_salted_side("b", "a"), ["block", "a", "b", "tile_a", "tile_b"])
        .filter(texts_differ | is_ordered)
        .select(
            when(is_ordered, row_a).otherwise(row_b).alias("first"),
            when(is_ordered, row_b).otherwise(row_a).alias("second"),
            texts_differ.cast("int").alias("edits"),
        )
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return pairs ``a`` and ``b`` of spellings with the same prefix and suffix around a gap.

    The gap spans one character in both strings (a substitution), or one character in one string
    and none in the other (an insertion). Blocks with a single spelling are skipped.
    """
    candidate_blocks = spellings.groupBy("block").count().filter("count > 1")
    length = F.length("spelling.text")
    start = col("start")
    width = col("width")
    prefix_and_suffix = left("spelling.text", start), substr(
        "spelling.text", start + width + 1
    )
    patterns = (
        lookup_join(spellings, candidate_blocks, ["block"], "left_semi")
        .withColumn("width", explode(lit([0, 1])))
        .filter(width <= length)
        .withColumn("start", explode(sequence(lit(0), length - width)))
        .withColumn("pattern", xxhash64(*prefix_and_suffix))
    )
    deletion_patterns = patterns.filter("width = 1").selectExpr(
        "block", "pattern", "spelling AS a"
    )
    return (
        deletion_patterns.join(
            patterns.withColumnRenamed("spelling", "b"), ["block", "pattern"]
        )
        .filter("(width = 0 OR a.text < b.text) AND levenshtein(a.text, b.text) = 1")
        .select("block", "a", "b")
        .distinct()
    )
