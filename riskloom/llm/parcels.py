"""Shuffle small packed records between many numbered groups using a bounded number of rows.

One row per record would cost far more than its few bytes of payload, and one row per sender-receiver pair scales as
senders times receivers. Records are therefore batched into rows (*parcels*) and routed through relays, as in a
butterfly network: each hop resolves one more digit of the receiver id, so no group sends more than ``FAN_OUT`` parcels.
No relay is needed for up to ``FAN_OUT`` receivers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

FAN_OUT = 512


@dataclass(frozen=True)
class ShuffleCodec:
    """Packs and routes records to receiver ids below ``n_receivers``. ``fields`` maps field names to NumPy dtypes."""

    fields: Mapping[str, str]
    n_receivers: int

    @property
    def schema(self) -> str:
        """The parcel DDL schema: next hop, ``(sender, receiver, length)`` runs, and one binary column per field."""
        return ", ".join(
            ["to long", *(f"{name} binary" for name in ("runs", *self.fields))]
        )

    def send(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack one sender's records into parcels for the first hop."""
        return self._pack(
            self._strides()[0],
            np.full(len(receivers), sender),
            receivers.astype(np.int64),
            fields,
        )

    def deliver(self, parcels: DataFrame, n_partitions: int) -> GroupedData:
        """Shuffle all parcels through the relays and group them by receiver (the ``to`` column)."""

        def route_to_next_hop(stride, table):
            return self._pack(
                stride,
                _expand_runs(table, 0),
                _expand_runs(table, 1),
                self._unpack(table),
            )

        grouped = parcels.repartition(n_partitions, "to").groupBy("to")
        for stride in self._strides()[1:]:
            grouped = (
                grouped.applyInArrow(partial(route_to_next_hop, stride), self.schema)
                .repartition(n_partitions, "to")
                .groupBy("to")
            )
        return grouped

    def open(self, parcels: pa.Table) -> tuple[np.ndarray, ...]:
        """Unpack a receiver's parcels into per-record sender ids, followed by one array per field in order."""
        return _expand_runs(parcels, 0), *self._unpack(parcels).values()

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * FAN_OUT < self.n_receivers:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def _pack(
        self, stride: int, senders: np.ndarray, receivers: np.ndarray, fields: Mapping
    ) -> pa.Table:
        """Pack records into one parcel per next hop.

        The next hop combines the receiver's digits from ``stride`` up with the sender's lower digits, which are the
        same for all senders in a call.
        """
        order = np.argsort(receivers, kind="stable")
        senders = senders[order]
        receivers = receivers[order]
        run_starts = np.flatnonzero(
            (np.diff(senders, prepend=-1) != 0) | (np.diff(receivers, prepend=-1) != 0)
        )
        runs = np.column_stack(
            [
                senders[run_starts],
                receivers[run_starts],
                np.diff(run_starts, append=len(order)),
            ]
        )
        next_hops, cuts = np.unique(
            runs[:, 1] - runs[:, 1] % stride + runs[:, 0] % stride, return_index=True
        )
        packed = {
            name: _encode_chunks(fields[name][order], run_starts[cuts])
            for name in self.fields
        }
        return pa.table(
            {
                "to": next_hops,
                "runs": _encode_chunks(runs.astype(np.uint32), cuts),
                **packed,
            }
        )

    def _unpack(self, parcels: pa.Table) -> dict[str, np.ndarray]:
        return {
            name: _decode_chunks(parcels[name], np.dtype(dtype))
            for name, dtype in self.fields.items()
        }


def _encode_chunks(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Serialise ``values`` into one binary chunk per start offset in ``cuts``.

    uint32 values mostly ascend within a parcel, so grouping their bytes by significance improves shuffle compression.
    """
    chunks = (values[start:stop] for start, stop in pairwise([*cuts, len(values)]))
    if values.dtype == np.uint32:
        return pa.array(
            [chunk.view(np.uint8).reshape(-1, 4).tobytes("F") for chunk in chunks],
            pa.binary(),
        )
    return pa.array([chunk.tobytes() for chunk in chunks], pa.binary())


def _decode_chunks(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    chunks = column.to_pylist()
    if kind == np.uint32:
        chunks = [
            np.frombuffer(chunk, np.uint8).reshape(4, -1).tobytes("F")
            for chunk in chunks
        ]
    return np.frombuffer(b"".join(chunks), kind)


def _expand_runs(parcels: pa.Table, column: int) -> np.ndarray:
    runs = (
        _decode_chunks(parcels["runs"], np.dtype(np.uint32))
        .reshape(-1, 3)
        .astype(np.int64)
    )
    return np.repeat(runs[:, column], runs[:, 2])
