"""A clean product table: spellings merged, genders moved out of the category, misspelt categories corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.functions.keys import normalize_text
from salesweek.operators.enrich import PRODUCT_COLUMNS
from salesweek.operators.joins import lookup_join


def _halves(text: Column) -> Column:
    """What two texts share if one inserted, removed or replaced character turns one into the other.

    Such an edit leaves the first or the last half of the shorter text as it is. As a text can't know
    whether it is the shorter one, it has the halves for its own length and for one character less.
    """
    size = F.length(text)

    def half(shorter: Column, last: bool) -> Column:
        kept = F.floor(shorter / 2).cast("int")
        part = F.right(text, shorter - kept) if last else F.left(text, kept)
        return F.struct(shorter.alias("shorter"), F.lit(last).alias("last"), part.alias("part"))

    return F.array(*[half(shorter, last) for shorter in (size, size - 1) for last in (False, True)])


def misspelt(categories: DataFrame, times: int = 20) -> DataFrame:
    """``category`` and the ``correct`` one it is a misspelling of, from one row for each product.

    A category is corrected to one that is a single inserted, removed or replaced character away and has
    at least ``times`` as many products. With several such, it stays.
    """
    counted = categories.where("category is not null").groupBy("category").agg(F.count("*").alias("products"))
    keyed = counted.withColumn("half", F.explode(_halves(F.col("category"))))
    # Only a category with this many products can correct another, so few rows meet in a half.
    common = keyed.where(F.col("products") >= times).select("half", F.col("category").alias("correct"), F.col("products").alias("others"))
    near = keyed.join(common, "half").where((F.col("others") >= times * F.col("products"))
                                            & (F.levenshtein("category", "correct", 1) == 1))
    return near.groupBy("category").agg(F.min("correct").alias("correct"), F.max("correct").alias("other")).where(
        "correct = other").drop("other")


def clean_products(product: DataFrame, times: int = 20) -> DataFrame:
    """``product`` with clean attributes, and the names of the ``repairs`` that changed each row, in order.

    * ``format``: attributes lose outer white space and are upper-cased; empty text becomes null.
    * ``gender``: a missing gender is taken from the front of the category (``KIDS_RUNNING``), if some product has it.
    * ``spelling``: a rare category one character away from a single frequent one becomes that one.
    """
    clean = product.select("productid", *[normalize_text(c).alias(c) for c in PRODUCT_COLUMNS],
                           (~F.forall(F.array(*[normalize_text(c).eqNullSafe(F.col(c)) for c in PRODUCT_COLUMNS]),
                                      lambda same: same)).alias("format"))
    genders = clean.where("gender is not null").select(F.col("gender").alias("known"), F.col("gender").alias("found")).distinct()
    front = F.when(F.col("gender").isNull() & F.contains("category", F.lit("_")), F.substring_index("category", "_", 1))
    moved = lookup_join(clean.withColumn("front", front), genders, "front", "known").withColumns({
        "gender": F.coalesce("gender", "found"),
        "category": F.when(F.col("found").isNull(), F.col("category")).otherwise(
            normalize_text(F.expr("substr(category, length(front) + 2)")))})
    corrected = lookup_join(moved, misspelt(moved.select("category"), times).withColumnRenamed("category", "wrong"), "category", "wrong")
    repairs = F.array_compact(F.array(F.when(F.col("format"), "format"), F.when(F.col("found").isNotNull(), "gender"),
                                      F.when(F.col("correct").isNotNull(), "spelling")))
    return corrected.select("productid", "division", "gender", F.coalesce("correct", "category").alias("category"),
                            repairs.alias("repairs"))
