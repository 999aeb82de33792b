"""Token counts at every word end of a text, so that later questions need no tokenizer.

The tokenizers this serves drop white space, so no token spans two words and
the count at a prefix is the count at the previous word's end plus that of one
word.  Each distinct word is encoded once and remembered, also for later tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .words import Words, pieces

#: Words remembered per worker process, none of them longer than so many bytes.
REMEMBERED, LONGEST = 1_000_000, 64


class WordCounts(dict):
    """Number of tokens of a word, encoded on first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def count(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        new = list({w for w in words if w not in self})
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            found = self.tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            self.update(zip(part, map(len, found), strict=True))
        counts = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        for w in new:
            if len(w) > LONGEST:
                del self[w]
        return counts


@cache
def word_counts(tokenizer_file: str) -> WordCounts:
    """The counts of this worker process, kept from task to task."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCounts(tokenizer)


def token_prefixes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each word of a text ends and how many tokens the text has up to there.

    ``tokenizer_file`` is a .json file of the tokenizers library whose tokens
    never hold white space; every executor must be able to read it.  Adds
    n_bytes (UTF-8), prefix_bytes and prefix_tokens (arrays, one entry per word)
    to the columns of ``docs`` other than text.  A NULL text counts as empty:
    zero bytes, empty arrays.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_bytes", "prefix_bytes", "prefix_tokens")]
    rows = docs.select(F.struct(*rest).alias("_rest"), "text")
    numbers = ArrayType(IntegerType(), False)
    schema = StructType([StructField("_rest", rows.schema["_rest"].dataType), StructField("n_bytes", LongType()),
                         StructField("prefix_bytes", numbers), StructField("prefix_tokens", numbers)])

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(tokenizer_file)
        for batch in pieces(batches):
            words = Words.of(batch["text"])
            tokens = np.concatenate([[0], np.cumsum(counts.count(words.words))])
            tokens = tokens[1:] - np.repeat(tokens[words.starts[:-1]], words.sizes)
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            ends = np.concatenate([[0], *map(word_ends, texts)])[1:]
            offsets = pa.array(words.starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["_rest"], pa.array(list(map(len, texts)), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(tokens.astype(np.int32)))], names=schema.names)

    return rows.mapInArrow(prefixes, schema).select("_rest.*", "n_bytes", "prefix_bytes", "prefix_tokens")


def word_ends(text: bytes) -> np.ndarray:
    """Byte offsets at which the words of a text end."""
    codes = np.frombuffer(text + b" ", np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def total_tokens() -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(budget: int) -> Column:
    """Length in bytes of the longest prefix of whole words that has at most ``budget`` tokens."""
    fits = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.when(fits > 0, F.element_at("prefix_bytes", fits)).otherwise(0)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = token_prefixes(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", total_tokens().alias("n_tokens"),
                          (total_tokens() > 2048).alias("over_limit"))
