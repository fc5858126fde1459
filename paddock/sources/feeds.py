"""The eight motor-racing feeds: how each arrives and how it is curated.

A feed arrives as text files (CSV or JSON) in a dated drop folder.  Each
:class:`Feed` records the file layout, the fixed schema the files are read
under, and the projection that turns raw rows into the curated table:
snake-case names, dropped ``url``/``statusId``, batch tags and load time.

Dimensions (circuits, races, constructors, drivers) arrive as full snapshots;
facts (results, pit stops, lap times, qualifying) arrive per race and are keyed
and partitioned by ``race_id``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import base_name, full_name

# Tail columns a curated table may carry after its feed columns.
LOAD_TS = "load_ts"
FILE_NAME = "file_name"
FILE_DATE = "file_date"
SOURCE_FILE_NAME = "source_file_name"


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str  # "dimension" or "fact"
    file_format: str  # "csv" or "json"
    path: str  # location inside a drop folder
    raw_schema: str  # DDL, in file order (CSV binds by position)
    columns: tuple[tuple[str, str], ...]  # (curated name, raw column) in write order
    tail: tuple[str, ...]  # which of load_ts/source_file_name/file_name/file_date, in order
    options: dict = field(default_factory=dict)
    partition_by: str | None = None
    keys: tuple[str, ...] = ()  # merge key, in curated names
    race_column: str | None = None  # raw race id column of a fact feed
    json_numbers: tuple[str, ...] = ()  # text columns sent as JSON numbers when numeric

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"

    @property
    def curated_columns(self) -> list[str]:
        return [name for name, _ in self.columns] + list(self.tail)


CIRCUITS = Feed(
    name="circuits",
    kind="dimension",
    file_format="csv",
    path="circuits.csv",
    options={"header": "true"},
    raw_schema=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt DOUBLE, url STRING"
    ),
    columns=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ),
    tail=(FILE_NAME, FILE_DATE, LOAD_TS),
    keys=("circuit_id",),
)

RACES = Feed(
    name="races",
    kind="dimension",
    file_format="csv",
    path="races.csv",
    options={"header": "true"},
    raw_schema=(
        "race_id BIGINT, year INT, round INT, circuitid BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    columns=(
        ("race_id", "race_id"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitid"),
        ("name", "name"),
        ("date", "date"),
        ("time", "time"),
    ),
    tail=(FILE_NAME, FILE_DATE),
    partition_by="race_year",
    keys=("race_id",),
)

CONSTRUCTORS = Feed(
    name="constructors",
    kind="dimension",
    file_format="json",
    path="constructors.json",
    raw_schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    columns=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    tail=(LOAD_TS, FILE_NAME, FILE_DATE),
    keys=("constructor_id",),
)

DRIVERS = Feed(
    name="drivers",
    kind="dimension",
    file_format="json",
    path="drivers.json",
    raw_schema=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    columns=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("fullname", "<fullname>"),
        ("dob", "dob"),
        ("first_name", "name.forename"),
        ("last_name", "name.surname"),
        ("nationality", "nationality"),
    ),
    tail=(FILE_NAME, FILE_DATE),
    keys=("driver_id",),
)

RESULTS = Feed(
    name="results",
    kind="fact",
    file_format="json",
    path="results.json",
    raw_schema=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    columns=(
        ("constructor_id", "constructorId"),
        ("driver_id", "driverId"),
        ("fastest_lap", "fastestLap"),
        ("fastest_lap_speed", "fastestLapSpeed"),
        ("fastest_lap_time", "fastestLapTime"),
        ("grid", "grid"),
        ("laps", "laps"),
        ("milliseconds", "milliseconds"),
        ("number", "number"),
        ("points", "points"),
        ("position", "position"),
        ("position_order", "positionOrder"),
        ("position_text", "positionText"),
        ("race_id", "raceId"),
        ("rank", "rank"),
        ("result_id", "resultId"),
        ("time", "time"),
    ),
    tail=(LOAD_TS, FILE_NAME, FILE_DATE),
    partition_by="race_id",
    keys=("result_id", "race_id"),
    race_column="raceId",
    json_numbers=("positionText", "statusId"),
)

PIT_STOPS = Feed(
    name="pit_stops",
    kind="fact",
    file_format="json",
    path="pit_stops.json",
    options={"multiLine": "true"},
    raw_schema=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    columns=(
        ("driver_id", "driverId"),
        ("duration", "duration"),
        ("lap", "lap"),
        ("milliseconds", "milliseconds"),
        ("race_id", "raceId"),
        ("stop", "stop"),
        ("time", "time"),
    ),
    tail=(LOAD_TS, FILE_NAME, FILE_DATE),
    partition_by="race_id",
    keys=("race_id", "driver_id", "stop"),
    race_column="raceId",
    json_numbers=("stop", "duration"),
)

LAP_TIMES = Feed(
    name="lap_times",
    kind="fact",
    file_format="csv",
    path="lap_times/lap_times_*",
    raw_schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    columns=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    tail=(LOAD_TS, SOURCE_FILE_NAME, FILE_NAME, FILE_DATE),
    partition_by="race_id",
    keys=("race_id", "driver_id", "lap"),
    race_column="raceId",
)

QUALIFYING = Feed(
    name="qualifying",
    kind="fact",
    file_format="json",
    path="qualifying",
    options={"multiLine": "true"},
    raw_schema=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    columns=(
        ("constructor_id", "constructorId"),
        ("driver_id", "driverId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
    ),
    tail=(LOAD_TS, FILE_NAME, FILE_DATE),
    partition_by="race_id",
    keys=("race_id", "qualify_id", "driver_id"),
    race_column="raceId",
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = tuple(f for f in FEEDS.values() if not f.is_fact)
FACTS = tuple(f for f in FEEDS.values() if f.is_fact)


def _raw_column(df: DataFrame, raw: str) -> Column:
    if raw == "<fullname>":
        return full_name(F.col("name.forename"), F.col("name.surname"))
    return F.col(raw)


def curate(
    feed: Feed,
    raw: DataFrame,
    file_name: str | None = None,
    load_ts: _dt.datetime | None = None,
    tail: tuple[str, ...] | None = None,
) -> DataFrame:
    """Raw feed rows → curated rows, in one projection.

    ``file_name`` is the caller's source label and ``load_ts`` the run time,
    both copied to every row.  ``file_date`` comes from the raw rows when they
    carry it (rows read from a dated drop do).  ``source_file_name`` is the
    base name of the file a row was read from: the ``source_file`` column if
    present, else the scan's own file metadata.
    """
    cols = [_raw_column(raw, src).alias(name) for name, src in feed.columns]
    for name in feed.tail if tail is None else tail:
        if name == LOAD_TS:
            cols.append(F.lit(load_ts).cast("timestamp").alias(LOAD_TS))
        elif name == FILE_NAME:
            cols.append(F.lit(file_name).cast("string").alias(FILE_NAME))
        elif name == FILE_DATE:
            value = F.col("file_date") if "file_date" in raw.columns else F.lit(None)
            cols.append(value.cast("string").alias(FILE_DATE))
        elif name == SOURCE_FILE_NAME:
            if "source_file" in raw.columns:
                value = base_name(F.col("source_file"))
            else:
                value = F.col("_metadata.file_name")
            cols.append(value.alias(SOURCE_FILE_NAME))
    return raw.select(*cols)
