"""Shuffle small integer records in compressed packets, for jobs with one record per word of a corpus.

Stored as rows, these records would be several times larger than the text. Instead, the records sent from one task
to one group are batched into a compressed, columnar packet, and Spark shuffles the packets. A task writing to too
many groups would produce tiny packets, so above ``2 ** fan_out_bits`` groups the records are shuffled in multiple
hops, each of which resolves some bits of the group id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from loyalens.llm.arrays import run_start_mask
from loyalens.runtime import get_shuffle_partitions

PACKET_SCHEMA = "group long, packet binary"


@dataclass(frozen=True)
class RecordRouter:
    """Routes records (the columns of an int64 matrix) to groups by the low ``bits`` of their first field.

    The first ``hash_fields`` fields are random. The remaining fields increase slowly and are delta-encoded.
    """

    fields: int
    hash_fields: int
    bits: int
    fan_out_bits: int = 11

    def pack(self, records: np.ndarray, origin: int, hop: int = 0) -> pa.Table:
        """Build the packets for one hop.

        ``origin`` is the current group id or, on the first hop, any number that varies by batch.
        """
        shift = hop * self.fan_out_bits
        mask = (1 << min(self.fan_out_bits, self.bits - shift)) - 1
        digits = (records[0] >> shift & mask).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(digits[order]))
        groups = (
            origin % (1 << self.bits) & ~(mask << shift)
            | digits[order[run_starts]].astype(np.int64) << shift
        )
        compressor = zstandard.ZstdCompressor(level=1)
        packets = [
            self._encode(records.take(indices, axis=1), compressor)
            for indices in np.split(order, run_starts)[1:]
        ]
        return pa.table({"group": groups, "packet": pa.array(packets, pa.binary())})

    def unpack(self, packets: pa.Table) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        return np.hstack(
            [
                self._decode(packet, decompressor)
                for packet in packets["packet"].to_pylist()
            ]
        )

    def _encode(
        self, records: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> bytes:
        """Delta-encode and compress records, grouping bytes by significance because most byte planes are constant."""
        records[self.hash_fields :, 1:] = np.diff(records[self.hash_fields :])
        return compressor.compress(
            records.view(np.uint8).reshape(self.fields, -1, 8).transpose(0, 2, 1).copy()
        )

    def _decode(
        self, packet: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> np.ndarray:
        planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            self.fields, 8, -1
        )
        records = np.stack(planes.transpose(1, 0, 2), axis=-1).view(np.int64)[..., 0]
        np.cumsum(records[self.hash_fields :], axis=1, out=records[self.hash_fields :])
        return records


def apply_to_groups(
    packets: DataFrame,
    routing: RecordRouter,
    func: Callable[[np.ndarray, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle the packets from ``routing.pack`` and call ``func`` with each group's records and group id."""
    n_partitions = max(
        get_shuffle_partitions(packets.sparkSession), (1 << routing.bits) // 4
    )

    def shuffle_and_apply(
        df: DataFrame,
        handler: Callable[[np.ndarray, int], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        groups = df.repartition(n_partitions, "group").groupBy("group")
        return groups.applyInArrow(
            lambda key, table: handler(routing.unpack(table), key[0].as_py()),
            output_schema,
        )

    for hop in range(1, math.ceil(routing.bits / routing.fan_out_bits)):
        packets = shuffle_and_apply(
            packets, partial(routing.pack, hop=hop), PACKET_SCHEMA
        )
    return shuffle_and_apply(packets, func, schema)
