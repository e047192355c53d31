"""Scratch storage in the shared checkpoint directory, so that jobs survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from linkloom.runtime import files

STEPS_PER_SAVE = 5
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch: ContextVar[Scratch | None] = ContextVar(
    "innermost_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linkloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write to limit disk usage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Inside a ``Scratch`` block the result lasts until the block exits; otherwise it is checkpointed.
    """
    return _store(df, _active_scratch.get())


def _store(df: DataFrame, scratch: Scratch | None) -> DataFrame:
    if scratch is not None:
        return scratch.save(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager that stores a job's intermediate tables and deletes them on exit.

    Using Parquet tables instead of checkpoints lets a loop delete superseded state, and lets Spark
    plan each iteration from actual sizes rather than estimates compounded over earlier iterations.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._saved: list[tuple[DataFrame, str]] = []
        self._cached: list[DataFrame] = []
        self._outer: Scratch | None = None

    def __enter__(self) -> Scratch:
        self._outer = _active_scratch.get()
        _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch.set(self._outer)
        for df in reversed(self._cached):
            df.unpersist()
        self.discard(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` and read it back, deleting the saved table ``replacing`` if given."""
        path = self.new_path()
        df.write.parquet(path)
        self.free(replacing)
        saved_df = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved_df, path))
        return saved_df

    def together(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union DataFrames returned by ``save`` using a single scan."""
        requested_ids = {id(df) for df in dfs}
        paths = [
            path for saved_df, path in self._saved if id(saved_df) in requested_ids
        ]
        if len(paths) != len(dfs):
            raise ValueError(
                "only distinct tables that this job still holds can be read together"
            )
        return self.spark.read.schema(dfs[0].schema).parquet(*paths)

    def free(self, df: DataFrame | None) -> None:
        """Delete the files backing a DataFrame returned by ``save``; ignore any other DataFrame."""
        for index, (saved_df, path) in enumerate(self._saved):
            if saved_df is df:
                del self._saved[index]
                self.discard(path)
                return

    def discard(self, path: str) -> None:
        """Delete a path returned by ``new_path``."""
        if self._folder not in (path, path.rpartition("/")[0]):
            raise ValueError(f"{path} doesn't belong to this job")
        fs, hadoop_path = files.resolve_path(self.spark, path)
        fs.delete(hadoop_path, True)

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` until the context exits. Lost cache blocks are recomputed."""
        self._cached.append(df.persist())
        df.write.format("noop").mode("append").save()
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so that it outlives this context."""
        return _store(df, self._outer)

    def iterate(
        self,
        state_df: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        iterations: int,
    ) -> DataFrame:
        """Apply ``step`` repeatedly, periodically saving the state to truncate the query plan."""
        saved_df = None
        for iteration in range(iterations):
            if iteration and iteration % STEPS_PER_SAVE == 0:
                state_df = saved_df = self.save(state_df, replacing=saved_df)
            state_df = step(state_df)
        return state_df

    def settle(
        self,
        state_df: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        is_active: Column,
    ) -> DataFrame:
        """Iterate until no row matches ``is_active``. ``step`` must be a no-op once converged."""
        saved_df = None
        while True:
            state_df = saved_df = self.save(
                self.iterate(state_df, step, STEPS_PER_SAVE), replacing=saved_df
            )
            if state_df.filter(is_active).isEmpty():
                return state_df
