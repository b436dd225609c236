"""A Bloom filter over ids, stored as a table so that it scales to any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.folders import Folder

# Each id sets six bits in one 64-bit word, with four ids per word: under 3 bytes per id and a 0.4% false positive rate.
IDS_PER_WORD = 4
BITS_PER_ID = 6

_WORDS_PER_FILE = 8_000_000
_SIZE_FILE = "_WORDS"


class IdBloomFilter:
    """A Bloom filter over a table's ``id`` column. False positives are possible, but false negatives are not."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, df: DataFrame) -> None:
        """Build and write the Bloom filter for ``df``. The target folder must not exist yet."""
        n_words = df.count() // IDS_PER_WORD + 1
        words = df.groupBy(_word_index(n_words).alias("word_no")).agg(
            F.bit_or(_id_bitmask()).alias("bits")
        )
        sorted_words = words.repartition(
            n_words // _WORDS_PER_FILE + 1, "word_no"
        ).sortWithinPartitions("word_no")
        # Parquet v2 delta-encodes the sorted word indices, so each takes only a few bits.
        sorted_words.write.option("parquet.writer.version", "v2").parquet(
            self.folder.uri, compression="zstd"
        )
        self.folder.write_text(_SIZE_FILE, str(n_words))

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_stored`` to rows with distinct ids, using only the saved filter. False means definitely new."""
        words = self.folder.spark.read.schema("word_no bigint, bits bigint").parquet(
            self.folder.uri
        )
        hashed = df.withColumns(
            {
                "word_no": _word_index(int(self.folder.read_text(_SIZE_FILE))),
                "own": _id_bitmask(),
            }
        )
        return hashed.join(words, "word_no", "left").selectExpr(
            *df.columns, "(bits & own) <=> own AS maybe_stored"
        )


def _word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_words))


def _id_bitmask() -> Column:
    # Each 6-bit slice of the hash selects one of the word's 64 bit positions.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64('bits', id), {6 * i}) & 63))"
        for i in range(BITS_PER_ID)
    )
    return F.expr(" | ".join(bit_exprs))
