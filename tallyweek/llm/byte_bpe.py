"""Byte-level byte-pair encoding (BPE) and decoding using a supplied merge rank table.

Text is pre-tokenized with a regex and each piece is merged independently. A segment tree over the piece's byte
positions tracks the leftmost lowest-rank pair, so a piece of n bytes takes O(n log n) time in the worst case.
"""

import base64
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pre-tokenization pattern used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache limits and batch size. These bound memory usage and do not affect results.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 64
_ROWS_PER_BATCH = 256

_NO_PAIR = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file on the driver. Each line holds a base64-encoded token and its rank, which is also its ID."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, rank_file))
        }


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a piece's token IDs, repeatedly merging the lowest-rank pair unless the piece is already a token.

    Leaf i of the segment tree packs (rank of the pair starting at byte i, i) into one integer, and each internal
    node is the minimum of its children. A merge updates three leaves: both merged parts and their predecessor.
    """
    if piece in ranks:
        return [ranks[piece]]
    length = len(piece)
    shift = length.bit_length()
    num_leaves = 1 << shift
    tree = [_NO_PAIR] * (2 * num_leaves)
    for start in range(length - 1):
        if (rank := ranks.get(piece[start : start + 2])) is not None:
            tree[num_leaves + start] = rank << shift | start
    for node in range((num_leaves + length) // 2, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_rank(start: int, rank: int | None) -> None:
        node = num_leaves + start
        value = _NO_PAIR if rank is None else rank << shift | start
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    while tree[1] != _NO_PAIR:
        start = tree[1] & (num_leaves - 1)
        middle = next_start[start]
        end = next_start[start] = next_start[middle]
        prev_start[end] = start
        update_rank(middle, None)
        update_rank(
            start, ranks.get(piece[start : next_start[end]]) if end < length else None
        )
        if start:
            update_rank(prev_start[start], ranks.get(piece[prev_start[start] : end]))

    token_ids, start = [], 0
    while start < length:
        token_ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return token_ids


class BytePairCodec:
    """Encodes and decodes columns row by row, without a shuffle. There are no special tokens.

    ``ranks`` must contain all 256 single-byte tokens so that any text can be encoded. It is broadcast once. Empty
    input produces empty output, and added columns overwrite input columns with the same names.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add token_ids and n_tokens for each ``text``, without truncation. Null and empty texts have no tokens."""
        encoded_df = docs.withColumn(
            "token_ids", self._apply(_Tables.encode, "text", "array<int>")
        )
        return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column; null for a null array or any null or unknown ID."""
        return df.withColumn(
            "decoded", self._apply(_Tables.decode, "token_ids", "binary")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single Python UDF pass."""
        result = self._apply(
            _Tables.round_trip, "text", "struct<ids: array<int>, bytes: binary>"
        )
        token_count = F.size(result.ids).cast("bigint")
        return docs.withColumns(
            {"token_ids": result.ids, "n_tokens": token_count, "decoded": result.bytes}
        )

    def _apply(
        self,
        batch_fn: Callable[["_Tables", pa.Array], pa.Array],
        column: str,
        return_type: str,
    ) -> Column:
        broadcast_ranks = self._ranks
        pattern = self._pattern

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = _Tables(broadcast_ranks.value, pattern)
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    yield batch_fn(tables, batch.slice(start, _ROWS_PER_BATCH))

        return F.arrow_udf(process_batches, return_type)(column)


class _Tables(dict):
    """Per-task vocabulary lookup tables. The dict caches each piece's packed token IDs, computed on a cache miss."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must not capture groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", merge_piece(piece.encode(), self._ranks)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        piece_lists = (
            self._splitter.findall(text or "", concurrent=False)
            for text in texts.to_pylist()
        )
        packed_ids = [b"".join(map(self.__getitem__, pieces)) for pieces in piece_lists]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(token_ids, 0), pc.less(token_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, token_ids, None))
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["ids", "bytes"]
        )
