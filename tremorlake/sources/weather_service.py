"""Weather service implementations: an HTTP client, a replay of recorded responses, and a caching wrapper."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    current_timestamp,
    from_json,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tremorlake.operators.enrich import (
    ARCHIVE,
    FORECAST,
    REQUEST_KEY,
    WeatherService,
    with_request_key,
)
from tremorlake.operators.keyed import (
    greatest_per_key,
    join_null_safe,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tremorlake.schemas import (
    BOOLEAN,
    DATE,
    HOURLY_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    record,
)
from tremorlake.scratch import materialize, materialize_with_metrics
from tremorlake.sources.files import list_input_paths, literal_path
from tremorlake.sources.folder import FileTable
from tremorlake.sources.http import HttpClient

REQUEST_PARAMETERS = (
    "latitude",
    "longitude",
    "hourly",
    "past_days",
    "start_date",
    "end_date",
)
REQUESTS_PER_COMMIT = 50_000

_CACHED_RESPONSE_SCHEMA = StructType(
    [
        *WEATHER_RESPONSE_SCHEMA,
        *record(is_final=BOOLEAN, asked_on=DATE, asked_about=DATE),
    ]
)


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays recorded responses without network access."""

    responses: DataFrame

    def respond(self, requests_df: DataFrame) -> DataFrame:
        return self.responses


@dataclass(frozen=True)
class HttpWeatherService:
    """Calls the forecast and archive APIs. Wrap it in ``CachedWeatherService`` to avoid repeating requests."""

    forecast_url: str
    archive_url: str
    client: HttpClient = field(default_factory=HttpClient)

    def respond(self, requests_df: DataFrame) -> DataFrame:
        url = when(col("source") == FORECAST, self.forecast_url).otherwise(
            self.archive_url
        )
        parameters = [
            part
            for name in REQUEST_PARAMETERS
            for part in (lit(name), col(name).cast("string"))
        ]
        raw_df = self.client.fetch(
            requests_df.withColumns({"url": url, "parameters": create_map(*parameters)})
        )
        responses_df = raw_df.withColumns(
            {
                "response_id": unix_micros(current_timestamp()),
                "fetched_at": current_timestamp(),
                "hourly": from_json("body", record(hourly=HOURLY_SCHEMA))["hourly"],
            }
        )
        return materialize(responses_df.select(*WEATHER_RESPONSE_SCHEMA.names))


@dataclass(frozen=True)
class CachedWeatherService:
    """Forwards only requests with no valid, successful cached response, and stores the results, including failures.

    Complete archive responses never expire. All others are valid only on the day they were fetched, because forecasts
    go stale and the archive backfills its gaps. The cache is partitioned by the requested date, so each call reads
    only the partitions it needs.

    Cache misses are materialized once and split into chunks. Each chunk's responses are committed before the next is
    sent, so an interruption loses at most ``requests_per_commit`` responses. With None, all are committed at once.

    Each call first compacts the small files left by earlier calls, so consume its result before calling again.
    """

    service: WeatherService
    path: str
    today: date
    requests_per_commit: int | None = REQUESTS_PER_COMMIT

    def respond(self, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        cache = FileTable(self.path, _CACHED_RESPONSE_SCHEMA, "asked_about")
        dated_df = requests_df.withColumn(
            "asked_about", coalesce("start_date", lit(self.today))
        )
        materialized_df, metrics = materialize_with_metrics(
            dated_df, {"dates": collect_set("asked_about")}
        )

        def read_unexpired() -> DataFrame:
            return cache.read(spark, metrics["dates"]).filter(
                (col("asked_on") == self.today) | col("is_final")
            )

        cache.merge_small_files(spark, metrics["dates"])
        for responses_df in self._answer_in_chunks(
            anti_join_null_safe(
                materialized_df, read_unexpired().filter(_is_successful()), REQUEST_KEY
            )
        ):
            cache.append(responses_df)
        return read_unexpired().select(*WEATHER_RESPONSE_SCHEMA.names)

    def _answer_in_chunks(self, requests_df: DataFrame) -> Iterable[DataFrame]:
        if not self.requests_per_commit:
            return [self._answer(materialize(requests_df))]
        if isinstance(self.service, RecordedWeatherService):
            # Every call scans the whole response log, so call once and chunk the result.
            return _iter_chunks(
                self._answer(materialize(requests_df)), self.requests_per_commit
            )
        return map(self._answer, _iter_chunks(requests_df, self.requests_per_commit))

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        """Left join each request to its best response, preferring successful ones and then the latest."""
        responses_df = with_request_key(self.service.respond(requests_df)).drop(
            "past_days", "end_date"
        )
        matched_df = semi_join_null_safe(responses_df, requests_df, REQUEST_KEY)
        best_df = greatest_per_key(
            matched_df, REQUEST_KEY, struct(_is_successful(), "response_id")
        )
        joined_df = join_null_safe(
            requests_df.drop("hourly"), best_df, REQUEST_KEY, "left"
        )
        is_final = (
            _is_successful()
            & (col("source") == ARCHIVE)
            & _has_all_hours(col("hourly"))
        )
        return joined_df.withColumns(
            {"is_final": is_final, "asked_on": lit(self.today)}
        )


def _iter_chunks(df: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Write ``df`` once, clustered by date, to files of at most ``chunk_size`` rows and yield a DataFrame per file."""
    clustered_df = df.hint("rebalance", "asked_about").sortWithinPartitions(
        "asked_about"
    )
    chunked_df, metrics = materialize_with_metrics(
        clustered_df, {"rows": count("*")}, rows_per_file=chunk_size
    )
    for path in list_input_paths(chunked_df) if metrics["rows"] else []:
        yield df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(200)


def _has_all_hours(hourly: Column) -> Column:
    non_null_counts = [
        zeroifnull(array_size(array_compact(hourly[name])))
        for name in HOURLY_SCHEMA.names
    ]
    return least(*non_null_counts) >= 24
