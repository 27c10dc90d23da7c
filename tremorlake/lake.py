"""Storage locations for each layer of the data lake."""

from dataclasses import dataclass
from typing import Self

from tremorlake.sources.tables import GoldTable, Table, gold_table, processed_table
from tremorlake.sources.weather_store import WeatherStore, weather_store


@dataclass(frozen=True)
class Lake:
    """Paths and tables shared across jobs. Use ``dataclasses.replace`` to override a layer's location."""

    landing: str
    feed_requests: str
    weather: WeatherStore
    weather_answers: str
    processed: Table
    gold: GoldTable
    derived: str
    schemas: str
    models: str
    quarantine: str
    results: str
    checkpoints: str

    @classmethod
    def under(cls, root: str, database: str = "tremorlake") -> Self:
        """Build the default lake layout under the ``root`` directory."""
        root = root.rstrip("/")
        return cls(
            landing=f"{root}/raw/quakes",
            feed_requests=f"{root}/raw/feed_requests",
            weather=weather_store(f"{root}/raw/weather"),
            weather_answers=f"{root}/raw/weather_answers",
            processed=processed_table(
                f"{database}.eq_processed", f"{root}/tables/processed"
            ),
            gold=gold_table(f"{database}.gold_quakes", f"{root}/tables/gold"),
            derived=f"{root}/derived",
            schemas=f"{root}/schemas",
            models=f"{root}/models",
            quarantine=f"{root}/quarantine",
            results=f"{root}/results",
            checkpoints=f"{root}/checkpoints",
        )
