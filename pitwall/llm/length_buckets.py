"""Pack texts into padded batches of a fixed token budget with the least padding.

Tokens are the UTF-8 bytes of a text, as byte-level models read them.  Texts are cut into
pieces of at most ``max_length`` tokens, so nothing is lost.  The histogram of piece lengths
over the whole corpus has at most ``max_length`` entries; dynamic programming over it
finds the bucket lengths with the least padding.  Every bucket is then dealt into parts
of bounded size, and each part into batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LENGTH = 4096
BATCH_TOKENS = 65536
BUCKETS = 16

#: Padded tokens in one part of a bucket, the unit that one task orders.
PART_TOKENS = 32_000_000


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths with the least total padding, for ascending lengths and their counts."""
    if not lengths.size:
        return []
    number = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    tokens = np.concatenate(([0], np.cumsum(counts * lengths))).astype(np.float64)
    least = np.full(lengths.size + 1, np.inf)
    least[0] = 0
    choices = []
    for _ in range(min(buckets, lengths.size)):
        open_cost = least + tokens
        after = np.full_like(least, np.inf)
        choice = np.zeros(lengths.size + 1, np.int64)
        for end in range(1, lengths.size + 1):
            padded = open_cost[:end] + lengths[end - 1] * (number[end] - number[:end])
            choice[end] = padded.argmin()
            after[end] = padded[choice[end]] - tokens[end]
        choices.append(choice)
        least = after
    chosen, end = [], lengths.size
    for choice in reversed(choices):
        chosen.append(int(lengths[end - 1]))
        end = int(choice[end])
    return chosen[::-1]


def packed_batches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_length: int = MAX_LENGTH,
                   batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS) -> DataFrame:
    """Assign every piece of every text to a padded batch.

    Returns one row per piece: the document's id, ``start`` and ``length`` (in tokens),
    ``bucket`` (the length all pieces of its batch are padded to), ``part`` and ``batch``
    (which number the batches of a bucket), ``place`` in the batch, and ``tokens`` (the
    bytes).  A batch holds at most ``batch_tokens`` tokens with padding, or a single piece; only the last one of
    a part may hold fewer pieces than fit.  Joining a document's pieces by ``start`` gives
    back its text.  Null and empty texts have no piece; repeated rows are packed repeatedly.
    """
    size = F.octet_length(text)
    whole = docs.where(size > 0).select(F.col(doc_id), F.col(text).cast("binary").alias("body"), size.alias("size"))
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length))
    sized = whole.withColumn("start", F.explode(starts)).withColumn("length", F.least(F.lit(max_length), F.col("size") - F.col("start")))

    histogram = sized.groupBy("length").count().orderBy("length").collect()
    lengths = np.array([r["length"] for r in histogram], np.int64)
    counts = np.array([r["count"] for r in histogram], np.int64)
    chosen = bucket_lengths(lengths, counts, buckets) or [max_length]
    held = np.bincount(np.searchsorted(chosen, lengths), counts, len(chosen))
    parts = [max(1, int(np.ceil(n * length / PART_TOKENS))) for n, length in zip(held, chosen)]

    bucket = F.least(*[F.when(F.col("length") <= length, length) for length in chosen], F.lit(chosen[-1]))
    part = F.element_at(F.array(*map(F.lit, parts)), F.array_position(F.array(*map(F.lit, chosen)), F.col("bucket")).cast("int"))
    order = F.xxhash64(F.col(doc_id), F.col("start"))
    inside = Window.partitionBy("bucket", "part").orderBy("order", "start")
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    pieces = (sized.withColumn("bucket", bucket).withColumn("order", order)
              .select(doc_id, "start", "length", "bucket", "order", F.pmod(F.shiftright("order", 20), part).cast("int").alias("part"),
                      F.expr("substring(body, start + 1, length)").alias("tokens")))
    return (pieces.withColumn("row", F.row_number().over(inside) - 1)
            .select(doc_id, "start", "length", "bucket", "part", F.floor(F.col("row") / room).alias("batch"),
                    (F.col("row") % room).alias("place"), "tokens"))
