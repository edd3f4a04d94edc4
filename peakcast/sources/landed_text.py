"""Raw landed text files: demand history CSVs and monthly weather CSVs.

Each landed file is one row holding the whole body.  Bodies are split into
numbered lines inside the scan tasks; header positions are found per file; data
lines are checked and parsed with built-in expressions (``from_csv`` for the
quoted weather rows), so nothing leaves the JVM.  Lines that fail go to a
quarantine table with their file path and line number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEMAND_HEADER = "Date,Hour,Market Demand,Area Demand"
WEATHER_HEADER_PREFIX = '"Date/Time"'
# The 24 columns of the monthly weather file, in file order, as named here.
WEATHER_FIELDS = [
    "date_time", "year", "month", "day", "time", "temp", "temp_flag", "dew", "dew_flag", "hum", "hum_flag",
    "wind_dir", "wind_dir_flag", "wind_spd", "wind_spd_flag", "visibility", "visibility_flag",
    "press", "press_flag", "humidex", "humidex_flag", "wind_chill", "wind_chill_flag", "weather",
]
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
CLIMATE_PREFIX = '"Climate Identifier",'


def latest_fetch(files: DataFrame) -> DataFrame:
    """One row per file path: the latest fetch, the longer body if two were fetched at once.

    ``files`` is read from a table.  The winners are found by their time, size and
    place in the table; only then are their bodies read, where they lie.  The list
    of winners is small enough to send to the tasks unless there are very many files.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    sized = files.select("file_path", F.struct("fetched_at", F.length("body").alias("size"), place.alias("place")).alias("fetch"))
    won = sized.groupBy("file_path").agg(F.max("fetch").alias("fetch")).select("fetch.place")
    placed = files.select("*", place.alias("_place"))
    return placed.join(won, placed["_place"] == won["place"], "left_semi").drop("_place")


def write_bodies(files: DataFrame, folder: str) -> int:
    """Write every row's body below ``folder`` as a file of its own name; returns their number.

    The tasks write, each row into a folder numbered by its place in the input, so
    repeated rows stay apart and a repeated task writes the same files again.
    ``folder`` is a path or address that all machines share.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for number, kind, path, body in zip(*(c.to_pylist() for c in batch.columns)):
                place = f"{root}/{kind}/{number}"
                store.create_dir(place)
                with store.open_output_stream(f"{place}/{path.rsplit('/', 1)[-1]}") as out:
                    out.write((body or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["written"])

    numbered = files.select(F.monotonically_increasing_id().alias("number"), "kind", "file_path", "body")
    return numbered.mapInArrow(write, "written long").agg(F.sum("written")).first()[0] or 0


def file_lines(files: DataFrame, is_header: Callable[[Column], Column], carry: list[str] | None = None) -> DataFrame:
    """One row per line, with its file's columns and ``line_no`` (1-based).

    ``header_line`` is the first line of the file for which ``is_header`` holds;
    ``is_data`` marks the lines with text after it.  Both are found inside the
    file's own row, so no line is shuffled.  ``carry`` names extra per-file
    columns to keep; ``climate_id`` is the identifier a weather preamble gives.
    A leading byte-order mark and trailing carriage returns are removed.
    """
    base = ["_file_row", "file_path", "kind", "fetched_at", *(carry or [])]
    split = files.withColumn("_file_row", F.monotonically_increasing_id()).select(*base, F.transform(
        F.split("body", "\n"), lambda x: F.regexp_replace(x, "^\ufeff|\r$", "")).alias("_lines"))
    named = F.filter("_lines", lambda x: x.startswith(CLIMATE_PREFIX))
    climate = F.array_max(F.transform(named, lambda x: F.regexp_extract(x, f'^{CLIMATE_PREFIX}"(.*)"$', 1)))
    header = F.nullif(F.array_position(F.transform("_lines", is_header), True), F.lit(0)).cast("int")
    # A select of its own: beside the generator these would be computed for every line.
    headed = split.select(*base, "_lines", header.alias("header_line"), F.nullif(climate, F.lit("")).alias("climate_id"))
    lines = headed.select(*base, "header_line", "climate_id", F.posexplode("_lines").alias("_pos", "line"))
    return lines.withColumn("line_no", F.col("_pos") + 1).drop("_pos").withColumn(
        "is_data", F.coalesce((F.col("line_no") > F.col("header_line")) & (F.col("line") != ""), F.lit(False)))


def demand_fields(line: str = "line") -> dict[str, Column]:
    parts = F.split(F.col(line), ",", -1)
    ok_shape = F.size(parts) == 4
    date_txt, hour_txt, market_txt, demand_txt = (F.trim(F.get(parts, i)) for i in range(4))
    date = F.when(date_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_txt, "yyyy-MM-dd"))
    hour = F.when(hour_txt.rlike(r"^[0-9]+$"), hour_txt.try_cast("int"))
    demand = F.when(demand_txt.rlike(NUMBER), demand_txt.try_cast("double"))
    market = F.when(market_txt != "", market_txt.try_cast("double"))
    ok = ok_shape & date.isNotNull() & hour.between(1, 24) & demand.isNotNull()
    return {"ok": F.coalesce(ok, F.lit(False)), "date": date, "hour": hour,
            "market_demand": market, "demand": demand}


def area_code_from_path(path: str = "file_path") -> Column:
    """Text between 'PUB_Demand_' and the last '_' of the file name."""
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    return F.regexp_extract(name, r"PUB_Demand_(.*)_[^_]*$", 1)


def weather_row(line: str = "line") -> Column:
    schema = ", ".join(f"{f} STRING" for f in WEATHER_FIELDS)
    return F.from_csv(F.col(line), schema, {"mode": "PERMISSIVE", "quote": '"'})


def weather_ts(date_time: Column) -> Column:
    """'yyyy-MM-dd HH:mm' as a naive timestamp, null when it does not parse."""
    ok = date_time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$")
    def part(start: int, length: int) -> Column:
        return F.substring(date_time, start, length).cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                                part(15, 2), F.lit(0)))


def field_count(line: str = "line") -> Column:
    """Number of quoted fields on a weather line."""
    return F.size(F.split(F.col(line), '","'))


def blank_to_null(c: Column) -> Column:
    return F.when(~F.trim(c).isin("", "NA"), c)
