"""Compact the small files that buffering and micro-batches leave in the raw layer and the weather store.

Lines are copied as raw text, so data that a parser would drop is preserved. A prefix sum of line sizes assigns lines to
output files, so a day of any size is spread over as many tasks as it has output files. A run replaces only the files
it listed, an interrupted run is completed by the next one, and a run that finds no new files writes nothing.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from itertools import chain, dropwhile, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    struct,
    substr,
    to_json,
    translate,
    when,
    zeroifnull,
)

from tremorlake.functions.binding import evaluate_once
from tremorlake.functions.scan_order import exclusive_running_sum
from tremorlake.schemas import TEXT, record
from tremorlake.scratch import materialize, temporary_results
from tremorlake.sources.appends import IdempotentAppender
from tremorlake.sources.files import FileSystemClient, literal_path, make_file_timestamp
from tremorlake.sources.followers import find_unconsumed_files
from tremorlake.sources.key_index import KeyIndex
from tremorlake.sources.landing import (
    MERGED_PREFIX,
    read_landed_files,
    escape_leading_bom,
)
from tremorlake.sources.swaps import FileReplacements
from tremorlake.sources.weather_store import (
    WeatherStore,
    build_file_label,
    key_in_name,
    label_in_name,
)

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20

_DAY_FOLDER = re.compile(r"(?:.*/)?(\d{4}/\d\d/\d\d)/")
_STAGED_NAME = re.compile(r"label=(.+)/number=(\d+)/")
_MERGED_RECORDS = "-part-merged-"


def compact_landing(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_BYTES,
    days: Iterable[date] | None = None,
) -> int:
    """Compact the landing files of all dates, or only ``days``, and return the number of files replaced.

    All lines and their order are preserved. Each output file is smaller than ``target_bytes``, excluding its last line.
    Already compacted files of at least half the target size are skipped. Concurrent appends are safe. For each date,
    compaction stops at the first file that a stream has not yet consumed.
    """
    fs = FileSystemClient(spark, path)
    replacements = FileReplacements(spark, path)
    timestamp = make_file_timestamp()
    replacements.settle()
    folders = [""] if days is None else [f"{day:%Y/%m/%d}/" for day in days]
    file_sizes = {
        folder + name: size
        for folder in folders
        for name, size in fs.sizes(f"{path}/{folder}").items()
    }
    in_use = IdempotentAppender(spark, path).paths_under_way() | find_unconsumed_files(
        spark, path, set(file_sizes)
    )

    def is_compacted(name: str) -> bool:
        return name.rpartition("/")[2].startswith(MERGED_PREFIX)

    files_by_day = {}
    for day, names in _group_file_names(
        filter(_DAY_FOLDER.match, file_sizes), lambda name: _DAY_FOLDER.match(name)[1]
    ).items():
        candidates = dropwhile(
            lambda name: is_compacted(name) and 2 * file_sizes[name] >= target_bytes,
            names,
        )
        eligible = list(takewhile(lambda name: name not in in_use, candidates))
        if not all(map(is_compacted, eligible)) and (
            len(eligible) > 1 or not 0 < file_sizes[eligible[0]] <= target_bytes
        ):
            files_by_day[day.replace("/", "-")] = eligible

    def build_output_name(staged_name: str) -> str:
        day, file_number = _STAGED_NAME.match(staged_name).groups()
        return f"{_DAY_FOLDER.match(files_by_day[day][0])[0]}{MERGED_PREFIX}{timestamp}-{file_number:0>9}.json"

    if input_files := list(chain(*files_by_day.values())):
        lines = read_landed_files(spark, path, input_files).select(
            translate("folder", "/", "-").alias("label"),
            "delivery_id.*",
            escape_leading_bom(col("line")).alias("line"),
        )
        replacements.replace(
            input_files, partial(_write_merged, lines, target_bytes), build_output_name
        )
    log.info(
        "merged %d files of %d dates in %s; %d are still in use",
        len(input_files),
        len(files_by_day),
        path,
        len(in_use),
    )
    return len(input_files)


def compact_weather_files(
    spark: SparkSession, store: WeatherStore, target_bytes: int = TARGET_BYTES
) -> int:
    """Compact weather files smaller than half the target size, and return the number of files replaced.

    Only days with multiple small files are compacted. If a record's key appears only in its file name, it is added to
    the record as a JSON field. The key index is also compacted.
    """
    store.recover(spark)
    timestamp = make_file_timestamp()
    input_files = _select_small_weather_files(
        FileSystemClient(spark, store.path).sizes(store.path), target_bytes
    )

    def build_output_name(staged_name: str) -> str:
        label, file_number = _STAGED_NAME.match(staged_name).groups()
        return f"day-{label}{_MERGED_RECORDS}{timestamp}-{file_number:0>9}.c000.json"

    if input_files:
        text = spark.read.text(
            [literal_path(f"{store.path}/{name}") for name in input_files]
        )
        store.replace_files(
            spark,
            input_files,
            partial(_write_merged, _label_record_lines(text), target_bytes),
            build_output_name,
        )
    KeyIndex(spark, store.path).compact()
    log.info("merged %d files in %s", len(input_files), store.path)
    return len(input_files)


def _select_small_weather_files(
    file_sizes: Mapping[str, int], target_bytes: int
) -> list[str]:
    small_files = (
        name
        for name, size in file_sizes.items()
        if re.fullmatch(r"[^/]*\.json", name) and 2 * size < target_bytes
    )
    multi_file_groups = (
        names
        for names in _group_file_names(small_files, label_in_name).values()
        if len(names) > 1
    )
    return [
        name
        for names in multi_file_groups
        if not all(_MERGED_RECORDS in name for name in names)
        for name in names
    ]


def _label_record_lines(text: DataFrame) -> DataFrame:
    """Label each record line, add its key if missing, and sort within partitions by label and source file block."""
    line = col("value")
    block_columns = ["file_path", "file_block_start"]
    with_metadata = text.select(
        line,
        *[f"_metadata.{name}" for name in block_columns],
        key_in_name().alias("name"),
    )
    json_fields = evaluate_once(
        from_json(line, record(enrichment_key=TEXT, quake_time=TEXT))
    )
    parsed = (
        with_metadata.filter(line.rlike(r"\S"))
        .withColumn("stated", json_fields)
        .select("*", "stated.*")
    )
    keyed = parsed.withColumns(
        {
            "line": when(
                col("enrichment_key").isNull(), _append_json_key(line, col("name"))
            ).otherwise(line),
            "enrichment_key": coalesce("enrichment_key", "name"),
        }
    )
    labelled = keyed.select(
        coalesce(build_file_label(), lit("none")).alias("label"), *block_columns, "line"
    )
    return labelled.sortWithinPartitions("label", *block_columns)


def _append_json_key(line: Column, key: Column) -> Column:
    """Append ``enrichment_key`` as the last JSON field, so that it overrides an existing null key.

    A line that is not a JSON object is preserved as a string in the ``unreadable`` field of a new object.
    """
    key_field = key.alias("enrichment_key")
    unclosed_json = regexp_replace(line, r"\s*\}\s*\z", "")
    separator = when(unclosed_json.endswith("{"), "").otherwise(",")
    json_with_key = concat(
        unclosed_json, separator, substr(to_json(struct(key_field)), lit(2))
    )
    is_parseable = (
        from_json(json_with_key, record(enrichment_key=TEXT))["enrichment_key"] == key
    )
    fallback_json = to_json(struct(key_field, line.alias("unreadable")))
    return when(is_parseable & (unclosed_json != line), json_with_key).otherwise(
        fallback_json
    )


def _write_merged(lines: DataFrame, target_bytes: int, path: str) -> None:
    """Write each ``label``'s lines to numbered files, ordered by ``file_path``, ``file_block_start`` and scan order.

    The first scan computes block sizes and the second computes each line's offset, so the lines are shuffled only once.
    """
    block_keys = ["label", "file_path", "file_block_start"]
    line_bytes = octet_length("line") + 1
    preceding_blocks = (
        Window.partitionBy("label")
        .orderBy(*block_keys[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with temporary_results(lines.sparkSession):
        # Materialize the block offsets so Spark has accurate size statistics when deciding whether to broadcast them.
        block_offsets = materialize(
            lines.groupBy(*block_keys).agg(
                zeroifnull(F.sum(F.sum(line_bytes)).over(preceding_blocks)).alias(
                    "start"
                )
            )
        )
        with_offsets = lines.withColumn(
            "offset", exclusive_running_sum(line_bytes, *block_keys)
        ).join(block_offsets, block_keys, "left")
        offset = coalesce(
            "start", raise_error("the files were divided in two ways")
        ) + col("offset")
        with_file_numbers = with_offsets.withColumns(
            {
                "offset": offset,
                "number": call_function("div", offset, lit(target_bytes)),
            }
        )
        ordered = with_file_numbers.repartition("label", "number").sortWithinPartitions(
            "label", "number", "offset"
        )
        writer = ordered.select("label", "number", "line").write.partitionBy(
            "label", "number"
        )
        writer.options(compression="none", maxRecordsPerFile=0).text(path)


def _group_file_names(
    names: Iterable[str], key_func: Callable[[str], str | None]
) -> dict[str | None, list[str]]:
    groups = defaultdict(list)
    for name in sorted(names):
        groups[key_func(name)].append(name)
    return groups
