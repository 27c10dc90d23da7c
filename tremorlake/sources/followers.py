"""Track the raw layer's streaming consumers and their progress, so that compaction doesn't affect them.

A streaming query sees a compacted file as new input. Each consumer therefore skips files compacted after its first
start, and compaction only selects files that every consumer has already read.
"""

import json
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tremorlake.sources.files import FileSystemClient, make_file_timestamp

_FIRST_START_FILE = "first_start.json"


def register_consumer(spark: SparkSession, path: str, checkpoint_dir: str) -> str:
    """Register the stream with this checkpoint as a consumer of ``path``, and return its first start timestamp."""
    source_fs = FileSystemClient(spark, path)
    checkpoint_fs = FileSystemClient(spark, checkpoint_dir)
    checkpoint_dir = checkpoint_fs.qualified(checkpoint_dir)
    if not source_fs.exists(
        entry_path := f"{_consumer_registry_path(path)}/{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex}"
    ):
        source_fs.write_note(entry_path, checkpoint_dir)
    if not checkpoint_fs.exists(
        first_start_path := f"{checkpoint_dir}/{_FIRST_START_FILE}"
    ):
        checkpoint_fs.write_note(first_start_path, make_file_timestamp())
    return checkpoint_fs.read_note(first_start_path)


def find_unconsumed_files(
    spark: SparkSession, path: str, file_names: set[str]
) -> set[str]:
    """Return the given files under ``path`` that some consumer hasn't committed. Deleted checkpoints are ignored."""
    fs = FileSystemClient(spark, path)
    unconsumed_files = set()
    root = f"{urlsplit(fs.qualified(path)).path}/"
    for consumer_id in fs.names(_consumer_registry_path(path)):
        checkpoint_dir = fs.read_note(f"{_consumer_registry_path(path)}/{consumer_id}")
        if FileSystemClient(spark, checkpoint_dir).exists(
            f"{checkpoint_dir}/{_FIRST_START_FILE}"
        ):
            committed_paths = (
                unquote(urlsplit(uri).path)
                for uri in _list_committed_files(spark, checkpoint_dir)
            )
            unconsumed_files |= file_names.difference(
                file.removeprefix(root) for file in committed_paths
            )
    return unconsumed_files


def _list_committed_files(spark: SparkSession, checkpoint_dir: str) -> list[str]:
    """Return the file URIs in each source's metadata log, up to its ``logOffset`` in the latest committed batch."""
    fs = FileSystemClient(spark, checkpoint_dir)
    file_uris = []
    if committed_batch_ids := [
        int(name) for name in fs.names(f"{checkpoint_dir}/commits") if name.isdecimal()
    ]:
        _version, _metadata, *offsets = fs.read_text(
            f"{checkpoint_dir}/offsets/{max(committed_batch_ids)}"
        ).splitlines()
        for source_index, offset in enumerate(offsets):
            if "logOffset" in offset:
                source_log_df = spark.read.json(
                    f"{checkpoint_dir}/sources/{source_index}",
                    "path string, batchId long",
                )
                file_uris += (
                    source_log_df.filter(
                        col("batchId") <= json.loads(offset)["logOffset"]
                    )
                    .toArrow()[0]
                    .to_pylist()
                )
    return file_uris


def _consumer_registry_path(path: str) -> str:
    return f"{path.rstrip('/')}.journal/followers"
