"""Periodic checkpointing of fits in a long hyperparameter search, so that an interruption loses only the last few."""

from __future__ import annotations

import threading
import time
import uuid

from riskloom.models.ridge import RidgeFit
from riskloom.runtime import collect_small, create_local_dataframe
from riskloom.sources.store import TableStore

# Buffered fits are flushed as a batch once this many seconds have passed since the last flush.
WRITE_INTERVAL = 10

_SCHEMA = (
    "fold int, c double, coefficients array<double>, iterations int, converged boolean"
)


class FitLog(dict[tuple[int, float], RidgeFit]):
    """Fits keyed by (fold, C), preloaded from ``store``. Exiting the ``with`` block flushes any buffered fits."""

    def __init__(self, store: TableStore):
        super().__init__()
        self._store = store
        self._lock = threading.Lock()
        self._unwritten = []
        self._written_at = time.monotonic()
        if table_names := store.names():
            fits_pdf = collect_small(
                store.spark.read.parquet(*map(store.path, table_names)),
                "the log of fits",
            )
            self.update(
                {
                    (fold, c): RidgeFit(*fit)
                    for fold, c, *fit in fits_pdf.itertuples(index=False)
                }
            )

    def __setitem__(self, key: tuple[int, float], fit: RidgeFit) -> None:
        with self._lock:
            super().__setitem__(key, fit)
            self._unwritten.append((*key, *fit))
        if time.monotonic() - self._written_at >= WRITE_INTERVAL:
            self._write()

    def __enter__(self) -> FitLog:
        return self

    def __exit__(self, *_) -> None:
        self._write()

    def _write(self) -> None:
        with self._lock:
            rows, self._unwritten, self._written_at = (
                self._unwritten,
                [],
                time.monotonic(),
            )
        if rows:
            self._store.write(
                uuid.uuid4().hex,
                create_local_dataframe(self._store.spark, rows, _SCHEMA).coalesce(1),
            )
