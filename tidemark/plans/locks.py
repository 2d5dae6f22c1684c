"""One writer per table: a lock file that its holder keeps fresh.

The holder rewrites its file every few seconds.  A file that has not been rewritten for the length of the
lease belongs to a run that died, and the next writer passes over it.
"""

from __future__ import annotations

import logging
import random
import threading
import time
import uuid

from pyspark.sql import SparkSession

from tidemark.session import list_dir

log = logging.getLogger("tidemark.locks")

LEASE_SECONDS = 60


class WriterBusy(RuntimeError):
    """Another writer holds the lock."""


class WriterLock:
    """``with WriterLock(spark, folder) as lock`` holds the lock of ``folder``.

    A lock that looks alive is watched for up to ``wait`` seconds, by default a little longer than the
    lease, so that a lock left by a crashed run never stops the next one.
    """

    def __init__(self, spark: SparkSession, folder: str, lease: float = LEASE_SECONDS, wait: float | None = None):
        self.spark, self.folder, self.lease = spark, folder, lease
        self.wait = lease * 1.25 if wait is None else wait
        self.name = uuid.uuid4().hex
        self._stop = threading.Event()
        self._renewed = 0.0

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _touch(self) -> None:
        path, fs = self._file(self.name)
        started = time.monotonic()
        fs.create(path, True).close()
        self._renewed = started

    def _modified(self, name: str) -> int | None:
        path, fs = self._file(name)
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None

    def _delete(self) -> None:
        path, fs = self._file(self.name)
        fs.delete(path, False)

    def _holder(self) -> str | None:
        """Another lock that was renewed within the lease, by the file system's clock."""
        now = self._modified(self.name)
        for name in list_dir(self.spark, self.folder):
            if name != self.name and not name.startswith("."):
                at = self._modified(name)
                if at is not None and now - at < self.lease * 1000:
                    return name
        return None

    def _renew(self) -> None:
        while not self._stop.wait(self.lease / 4):
            try:
                self._touch()
            except Exception:  # tried again at the next turn; check() stops the writer if none succeeds
                log.warning("could not renew the lock %s/%s", self.folder, self.name, exc_info=True)

    def check(self) -> None:
        """Fail if the lock may have passed to another writer.  Called right before each commit."""
        if time.monotonic() - self._renewed >= self.lease:
            raise WriterBusy(f"lost the lock {self.folder}/{self.name}")

    def __enter__(self) -> "WriterLock":
        deadline = time.monotonic() + self.wait
        while True:
            self._touch()
            holder = self._holder()
            if holder is None:
                break
            self._delete()
            if time.monotonic() >= deadline:
                raise WriterBusy(f"another writer holds {self.folder}/{holder}")
            time.sleep(min(self.lease / 10, 2) * random.uniform(0.5, 1))
        self._thread = threading.Thread(target=self._renew, daemon=True)
        self._thread.start()
        return self

    def __exit__(self, *_) -> None:
        self._stop.set()
        self._thread.join()
        self._delete()
