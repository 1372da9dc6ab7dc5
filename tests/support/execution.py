"""Helpers for inspecting query plans, task metrics and job output files."""

import io
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = [
        n for _, n in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(counts) / sum(counts)


@contextmanager
def records_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the Spark jobs run inside the block.

    The counter is populated on exit with the records ``read`` and ``shuffled``, ``shuffled_bytes``,
    and ``task_memory``: the peak bytes any one task used for sorts, joins and aggregations.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    with TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for path in Path(log_dir).glob("*/events_*"):
            for event in map(json.loads, path.read_bytes().splitlines()):
                if task := event.get("Task Metrics"):
                    metrics["read"] += task["Input Metrics"]["Records Read"]
                    shuffle_write = task["Shuffle Write Metrics"]
                    metrics["shuffled"] += shuffle_write["Shuffle Records Written"]
                    metrics["shuffled_bytes"] += shuffle_write["Shuffle Bytes Written"]
                    metrics["task_memory"] = max(
                        metrics["task_memory"], task["Peak Execution Memory"]
                    )


def snapshot_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_stored_text(directory: Path | str) -> str:
    """Concatenate the contents of all files under a directory, decoding Parquet files."""
    return "".join(
        str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else content
        )
        for path, content in snapshot_files(directory).items()
    )
