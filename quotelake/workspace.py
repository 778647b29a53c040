"""Helpers for intermediate results, kept in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import filesystem
from quotelake.errors import StorageError
from quotelake.schemas import Schema, to_ddl

T = TypeVar("T")

BROADCAST_BYTES = 8 * 2**20


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may do without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quotelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps do not recompute them."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but use the on-disk size instead of the optimizer's estimate.

    The result is coalesced according to its size, and gets a broadcast hint if it is small.
    Larger tables use a shuffle join, with the ``otherwise`` join hint if one is given. Loops must
    use this: each join multiplies size estimates, so an estimate carried across iterations soon
    has so many digits that planning takes minutes.
    """
    spark = rows.sparkSession
    checkpointed_jdf = materialize(rows)._jdf
    rdd = checkpointed_jdf.logicalPlan().rdd()
    size_bytes = filesystem.get_size_bytes(spark, rdd.getCheckpointFile().get())
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        rdd, checkpointed_jdf.schema(), False
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // BROADCAST_BYTES
    )
    rows = DataFrame(jdf_without_stats, spark).coalesce(num_partitions)
    join_hint = "broadcast" if size_bytes <= BROADCAST_BYTES else otherwise
    return rows.hint(join_hint) if join_hint else rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], layout: Schema
) -> DataFrame:
    """Create a small DataFrame, such as one row per date, whose size the optimizer knows."""
    schema = StructType.fromDDL(to_ddl(layout))
    records = [dict(zip(layout, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so no write is left in progress.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    get_shared_root(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
