"""A Bloom filter built from SQL functions, for pre-filtering a wide table before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 2**14
MAX_WORDS = 2**22
WORDS_PER_PAGE = 2**10
KEYS_PER_WORD = 2
MAX_KEYS_PER_WORD = 32
BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter of at most 32 MB. Each row of ``keys`` sets bits in one 64-bit word.

    There are no false negatives, even for null keys. The false positive rate is about 0.1% for up
    to 8 million keys, then rises until every row passes. ``keys`` is scanned twice, so it should
    be materialised.
    """

    def __init__(self, keys: DataFrame):
        n_keys = keys.count()
        self._n_words = min(max(n_keys // KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)
        self._words = (
            self._build(keys) if n_keys <= MAX_WORDS * MAX_KEYS_PER_WORD else None
        )

    def might_contain(self, *key: Column | str) -> Column:
        """Test for possible membership. Column types must match those used to build the filter."""
        if self._words is None:
            return F.lit(True)
        word_index, mask = self._place(F.xxhash64(*key))
        return (
            F.bitwise_not(F.get(self._words.scalar(), word_index)).bitwiseAND(mask) == 0
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        word_index = (
            F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % self._n_words
        ).cast("int")
        bit_offsets = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
        )
        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        )
        return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)

    def _build(self, keys: DataFrame) -> DataFrame:
        def collect_sorted(sort_col: str, value_col: str) -> Column:
            return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[
                value_col
            ]

        zero_words = keys.sparkSession.range(self._n_words).select(
            F.col("id").cast("int"), F.lit(0)
        )
        masks = keys.select(*self._place(F.xxhash64(*keys.columns))).union(zero_words)
        return (
            masks.toDF("word", "mask")
            .withColumn("page", F.floor(F.col("word") / WORDS_PER_PAGE))
            .repartition("page")
            .groupBy("page", "word")
            .agg(F.bit_or("mask").alias("mask"))
            .groupBy("page")
            .agg(collect_sorted("word", "mask").alias("masks"))
            .agg(F.flatten(collect_sorted("page", "masks")))
        )
