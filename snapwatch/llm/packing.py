"""Packing documents into training sequences by powers of two.

A document's token ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one piece for each binary digit of what
is left.  Each piece is a sequence of its own, so no sequence crosses documents
and none needs padding.  Training draws batches from buckets of equal length.
"""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows

#: How the byte-level vocabulary splits a text before merging: English endings,
#: letters, digits and other marks, each with one leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The vocabulary's tokens that stand for themselves wherever a text holds them.
SPECIAL = {"<|endoftext|>": 50256}


def encoder(path: str | None = None, special: dict[str, int] = SPECIAL):
    """A function from text to ids, from a file of byte ranks.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR
    names on the machine that runs the task.  A special token written out in a text is
    that token, as in the vocabulary's own tokenizer.
    """
    import tiktoken

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={k: v for k, v in ranks.items() if v not in special.values()}, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all") if any(t in text for t in special) else encoding.encode_ordinary(text)


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none over ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_by_powers(docs: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 2048,
                   end_id: int = 1, ranks: str | None = None) -> DataFrame:
    """Pieces of every document: (key, start, length, tokens, doc_tokens, bucket, sequence_id, offset).

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.  ``end_id``
    closes each document; a null or empty text is that id alone.  ``bucket`` is the
    binary logarithm of the length.  A piece fills its sequence, so ``offset`` is 0.
    Repeated rows are packed once each; other columns are ignored.  Nothing is
    shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def make():
        encode = encoder(ranks)

        def cut(doc, body):
            ids = encode(body or "")
            ids.append(end_id)
            ids = np.array(ids, "<u4")
            start = 0
            for length in binary_lengths(len(ids), longest):
                yield doc, start, length, ids[start:start + length].tobytes(), len(ids), length.bit_length() - 1
                start += length

        return cut

    kind = docs.schema[key].dataType.simpleString()
    pieces = map_rows(docs.select(key, text), make,
                      f"{key} {kind}, start long, length long, tokens binary, doc_tokens long, bucket int")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences with one folder per length, from which a trainer draws batches."""
    packed.write.partitionBy("bucket").parquet(folder)
