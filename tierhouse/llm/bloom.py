"""Use a Bloom filter to prune non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.sources.scratch import materialize

# Maximum number of 64-bit words in the filter table, which caps the broadcast size at about 100 MB.
MAX_WORDS = 2**22

# This many keys per word gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """A blocked Bloom filter on one key column. Each key sets a few bits in a single word.

    There are no false negatives. Beyond tens of millions of keys, the false positive rate rises
    until the join shuffles all rows, as it would without the filter.
    """

    def __init__(self, keys_df: DataFrame, name: str):
        self._name = name
        self._size = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        words_df = keys_df.groupBy(self._word().alias("bloom_word")).agg(
            F.bit_or(self._bits()).alias("bloom_bits")
        )
        self._words = materialize(words_df)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return self._probe(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.withColumns({"word": self._word(), "bits": self._bits()})
        all_bits_set = F.col("bloom_bits").bitwiseAND(F.col("bits")) == F.col("bits")
        join_condition = (F.col("word") == F.col("bloom_word")) & all_bits_set
        return hashed_df.join(F.broadcast(self._words), join_condition, how).drop(
            "word", "bits"
        )

    def _word(self) -> Column:
        return F.pmod(F.xxhash64(self._name), F.lit(self._size))

    def _bits(self) -> Column:
        """Build the key's bitmask. A shift uses only the low six bits of its count, so one hash gives all positions."""
        mask = F.lit(0).cast("bigint")
        key_hash = F.hash(self._name)
        for i in range(_BITS_PER_KEY):
            mask = mask.bitwiseOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), F.shiftright(key_hash, 6 * i)
                )
            )
        return mask
