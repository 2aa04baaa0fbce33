"""Brand extraction: the leading words of a company name, before its generic descriptors.

Names are matched by grouping on the brand, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    count,
    count_if,
    explode,
    size,
    transform,
    when,
)

from gridtally.functions.names import name_words
from gridtally.sources.schemas import NAME
from gridtally.sources.scratch import materialize

# Stop words: they describe a company's industry or location, so they do not identify its owner.
INDUSTRY_WORDS = tuple(
    "assets atomic battery bioenergy biomass cable chp clean commodities coupling electric "
    "electricity energi energia energie energy farm flex flexibility gas generating generation "
    "green grid group holding holdings hydro interconnector interconnectors international link "
    "management market markets nuclear offshore onshore operations peaking power project pumped "
    "renewable renewables retail services solar solutions station storage supply trading wind "
    "windfarm".split()
)
PLACE_WORDS = tuple(
    "britain british central east eastern england english europe european first gb global great "
    "london national new north northern scotland scottish sea south southern uk united wales "
    "welsh west western".split()
)


def extract_brands(names_df: DataFrame) -> DataFrame:
    """Extract the `brand` of each distinct name, skipping names with no words.

    The brand runs to the end of the name's first sequence of non-stop words. All words are kept if
    there is no such sequence, or if the brand would be a single common word: one that is the brand
    in at most half of the names containing it. This rule is independent of the register's size.
    """
    words, brand = col("words"), col("brand")
    stop_word_flags = transform(
        words, lambda word: word.isin(*INDUSTRY_WORDS, *PLACE_WORDS)
    )
    first_distinctive_pos = array_position("generic", False).cast("int")
    remaining_flags = when(
        first_distinctive_pos > 0,
        F.slice("generic", first_distinctive_pos, size(words)),
    )
    next_stop_word_pos = array_position(remaining_flags, True).cast("int")
    brand_length = when(
        next_stop_word_pos > 0, first_distinctive_pos + next_stop_word_pos - 2
    )
    candidates_df = materialize(
        names_df.select(NAME, name_words(col(NAME)).alias("words"))
        .where(size(words) > 0)
        .withColumn("generic", stop_word_flags)
        .withColumn("brand", F.slice(words, 1, brand_length.otherwise(size(words))))
    )
    occurrences_df = candidates_df.select(
        brand, explode(array_distinct(words)).alias("word")
    )
    brand_count = count_if(brand == array("word"))
    word_stats_df = occurrences_df.groupBy("word").agg(
        (2 * brand_count <= count("*")).alias("is_common")
    )
    resolved_brand = when(col("is_common"), words).otherwise(brand)
    flagged_df = candidates_df.join(word_stats_df, brand == array("word"), "left")
    return flagged_df.select(NAME, array_join(resolved_brand, " ").alias("brand"))
