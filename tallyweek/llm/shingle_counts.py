"""Compute the corpus-wide frequency of each shingle and return it to every document block that contains it.

One row per shingle would shuffle many times the size of the corpus, so counts are packed into arrays. With an
all-to-all exchange, the arrays would shrink to single shingles as the corpus grew. They are routed through a butterfly
network instead: at each hop a node sums its incoming counts and forwards them to a bounded number of nodes whose IDs
differ from its own in one digit. The final layer holds the totals, and totals greater than one return along the same
route. Each node processes about one block of data and receives a frequent shingle at most once per sender.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

MAX_FAN_OUT = 256

# A key's upper 32 bits hold its remaining route and are omitted on the last hop.
# A response keeps the sender and receiver of its request.
MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "routes": pa.binary(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class Butterfly:
    """A butterfly network with ``hops`` layers after the blocks. Node IDs have ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def for_blocks(cls, num_blocks: int) -> "Butterfly":
        hops = max(math.ceil(math.log(num_blocks, MAX_FAN_OUT)), 1)
        return cls(math.ceil(num_blocks ** (1 / hops)), hops)

    @property
    def width(self) -> int:
        return self.fan_out**self.hops

    def counts_of(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build the messages that send a block's shingle counts to the first layer."""
        return self._sent(
            0, block_id, *np.unique(self._keys(hashes), return_counts=True)
        )

    def totals_of(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's shingles in the responses to its messages."""
        return self._looked_up(0, self._keys(hashes), responses)

    def relay(self, hop: int, messages: pa.Table) -> pa.Table:
        keys, counts, _ = _unpack_messages(messages)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return self._sent(
            hop,
            messages["receiver"][0].as_py(),
            unique_keys,
            np.bincount(inverse, counts),
        )

    def answer(
        self, hop: int, messages: pa.Table, responses: pa.Table | None = None
    ) -> pa.Table:
        """Respond to ``messages`` using the next layer's ``responses`` or, in the final layer, the summed counts."""
        keys, counts, lengths = _unpack_messages(messages)
        if responses is None:
            inverse = np.unique(keys.astype(np.uint32), return_inverse=True)[1]
            totals = np.bincount(inverse, counts)[inverse]
        else:
            totals = self._looked_up(hop, keys, responses)
        offsets = np.cumsum(lengths)
        headers = messages.select(["sender", "receiver"]).to_pylist()
        parts = zip(headers, np.split(keys, offsets), np.split(totals, offsets))
        rows = (
            header | self._packed(hop, msg_keys[total > 1], total[total > 1])
            for header, msg_keys, total in parts
        )
        return pa.Table.from_pylist(
            [row for row in rows if row["keys"]], MESSAGE_SCHEMA
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the destination node ID, then 32 bits that identify the shingle within that node."""
        return (hashes >> 32) % self.width << 32 | hashes & 0xFFFFFFFF

    def _digit_value(self, hop: int) -> int:
        return self.fan_out ** (self.hops - hop - 1)

    def _sent(
        self, hop: int, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        stride, rows = self._digit_value(hop), []
        bounds = np.searchsorted(
            keys, np.arange(self.fan_out + 1, dtype=np.uint64) * (stride << 32)
        )
        for digit in np.flatnonzero(np.diff(bounds)).tolist():
            span = slice(*bounds[digit : digit + 2])
            receiver = sender + (digit - sender // stride % self.fan_out) * stride
            payload = self._packed(
                hop + 1, keys[span] - (digit * stride << 32), counts[span]
            )
            rows.append({"sender": sender, "receiver": receiver} | payload)
        return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)

    def _packed(
        self, target_hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> dict[str, bytes]:
        """Serialize keys and counts. Counts only rank the shingles, so float32 is sufficient at any scale."""
        routes = (keys >> 32).astype("<u4").tobytes() if target_hop < self.hops else b""
        return {
            "routes": routes,
            "keys": keys.astype("<u4").tobytes(),
            "counts": counts.astype("<f4").tobytes(),
        }

    def _looked_up(
        self, hop: int, wanted: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        """Look up the total for each key in ``wanted``. Keys missing from the responses have a count of one."""
        responses = responses.sort_by("receiver")
        stride = self._digit_value(hop)
        keys, totals, lengths = _unpack_messages(responses)
        digits = (
            responses["receiver"].to_numpy().astype(np.uint64) // stride % self.fan_out
        )
        keys = np.append(
            keys + np.repeat(digits * (stride << 32), lengths), np.uint64(2**64 - 1)
        )
        indices = np.searchsorted(keys, wanted)
        return np.where(keys[indices] == wanted, np.append(totals, 1)[indices], 1)


def compute_responses(
    messages: DataFrame, butterfly: Butterfly, hop: int = 1
) -> DataFrame:
    """Compute the responses to the messages (``MESSAGE_SCHEMA``) received by layer ``hop``."""
    schema = from_arrow_schema(MESSAGE_SCHEMA)
    by_receiver = messages.groupBy("receiver")
    if hop == butterfly.hops:
        return by_receiver.applyInArrow(
            lambda requests: butterfly.answer(hop, requests), schema
        )
    downstream = compute_responses(
        by_receiver.applyInArrow(
            lambda requests: butterfly.relay(hop, requests), schema
        ),
        butterfly,
        hop + 1,
    )
    cogrouped = by_receiver.cogroup(downstream.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda requests, responses: butterfly.answer(hop, requests, responses), schema
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and counts of the messages, and the number of keys in each message."""
    routes, keys, counts = (
        b"".join(messages[name].to_pylist()) for name in ("routes", "keys", "counts")
    )
    keys = np.frombuffer(keys, "<u4").astype(np.uint64)
    if routes:
        keys |= np.frombuffer(routes, "<u4").astype(np.uint64) << 32
    return (
        keys,
        np.frombuffer(counts, "<f4"),
        pc.binary_length(messages["keys"]).to_numpy() // 4,
    )
