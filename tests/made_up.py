"""Input rows for the tests. All names, ids and malformed lines here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duewatch.settings import FEATURES
from duewatch.sources.inputs import SCHEMAS, SHIPMENT_COLUMNS, get_schema_ddl

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 3, 4, 12)
LATE = {"actual_delivery_date": date(2024, 3, 9)}

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_shipment(shipment_id: str = "S1", **overrides) -> dict:
    """Build a valid shipment, ordered on Monday 4 March 2024 and delivered on time that Thursday."""
    return {
        "shipment_id": shipment_id,
        "order_date": date(2024, 3, 4),
        "expected_delivery_date": date(2024, 3, 7),
        "actual_delivery_date": date(2024, 3, 7),
        "origin_city": "Alder",
        "destination_city": "Birch",
        "origin_state": "North",
        "destination_state": "South",
        "distance_km": 500,
        "carrier": "Swift",
        "shipping_mode": "Road",
        "shipment_weight_kg": 10.0,
        "delivery_status": "Delivered",
    } | overrides


def update(
    update_id: int, shipment_id: str = "S1", hour: float = 0, **overrides
) -> dict:
    """Build an upsert record whose event and arrival times are both `hour` hours after noon."""
    event_time = NOON + timedelta(hours=hour)
    metadata = {"update_id": update_id, "change_type": "upsert"}
    return (
        metadata
        | {"updated_at": event_time, "received_at": event_time}
        | make_shipment(shipment_id)
        | overrides
    )


def delete(update_id: int, shipment_id: str = "S1", hour: float = 0) -> dict:
    """Build a delete record in which every shipment column except the id is null."""
    null_fields = {name: None for name in SHIPMENT_COLUMNS if name != "shipment_id"}
    return update(update_id, shipment_id, hour, change_type="delete", **null_fields)


def score(
    score_id: int,
    shipment_id: str,
    value: float | None,
    hour: float = 0,
    version: str = "v1",
) -> dict:
    """Build a score_log row timestamped `hour` hours after noon."""
    values = (score_id, shipment_id, version, NOON + timedelta(hours=hour), value)
    return dict(zip(SCHEMAS["score_log"], values))


def line(
    line_id: int, text: str | None, file_name: str = "a.txt", hour: float = 0
) -> dict:
    """Build a shipment_lines row for one raw input line."""
    values = (line_id, file_name, NOON + timedelta(hours=hour), text)
    return dict(zip(SCHEMAS["shipment_lines"], values))


def to_raw_line(row: dict) -> str:
    """Serialize a shipment as a pipe-delimited line, as in a landing file."""
    return "|".join(
        "" if row[name] is None else str(row[name]) for name in SHIPMENT_COLUMNS
    )


def make_rows(table: str, *values: Sequence) -> list[dict]:
    """Build rows for a table from values given in column order."""
    return [dict(zip(SCHEMAS[table], row, strict=True)) for row in values]


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from the rows using the table's declared schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), get_schema_ddl(table))


def land(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a table's directory, keeping it hidden until fully written."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, empty unless rows are given, and return the directory path."""
    for table in SCHEMAS:
        land(data_dir, table, tables.get(table, ()))
    return str(data_dir)


class EdgeCaseTables:
    """Generate small tables with ties, duplicates, nulls, boundary values and one skewed shipment id."""

    CITIES = ("Alder", "Birch", "Cedar", "Dogwood", "Elm", "Zélkova")
    ODD_CITIES = (None, "", "alder", "Alder ", "Zélkova", "x" * 3000)
    CARRIERS = ("Swift", "Steady", "Slow", "Ａir", "\U0001f69a Haul")
    FLOODED = "S7"

    def __init__(self, seed: int, shipments: int = 500):
        self.random = random.Random(seed)
        self.ids = [f"S{number}" for number in range(shipments)]
        # These ids sort differently by code point than by UTF-16 code unit or case-insensitively.
        self.ids += ["s1", "S1 ", "SＡ", "S\U0001f69a"]

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for nine input tables, keyed by table name."""
        return {
            "shipments_raw": self._with_repeats(
                [self._shipment(key) for key in self.ids[40:]]
            ),
            "shipment_lines": [self._line(number) for number in range(300)],
            "shipment_updates": self._with_repeats(
                [self._update(n) for n in range(600)]
            ),
            "score_log": self._with_repeats([self._score(n) for n in range(1200)]),
            "weather_reports": self._with_repeats(
                [self._report(n) for n in range(150)]
            ),
            "weather_risk": make_rows(
                "weather_risk",
                ("Alder", 0.9, "Storm"),
                ("alder", 0.0, "rain"),
                (" ALDER ", 1.0, "Fog"),
                ("Birch", NAN, None),
                ("Cedar", None, "unknown"),
                ("Zélkova", 1.5, "Clear"),
            ),
            "traffic_risk": [
                {
                    "origin_city": origin,
                    "destination_city": dest,
                    "avg_traffic_index": self._traffic(),
                }
                for origin in (*self.CITIES, "alder")
                for dest in self.random.sample(self.CITIES, 4)
            ],
            "carrier_reliability": make_rows(
                "carrier_reliability",
                ("Swift", 0.05, 0.0),
                ("swift", 1.0, INF),
                ("Steady", NAN, -1.0),
                ("Slow", 1.2, None),
            ),
            "forest_nodes": self.forest(),
        }

    def _mostly(self, typical_values: Sequence, edge_cases: Sequence):
        return self.random.choice(
            edge_cases if self.random.random() < 0.08 else typical_values
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 60
        return self.random.sample(rows, len(rows))

    def _some_id(self) -> str:
        return (
            self.FLOODED if self.random.random() < 0.3 else self.random.choice(self.ids)
        )

    def _day(self) -> date:
        start = self.random.choice(
            [
                date(2022, 12, 24),
                date(2023, 9, 26),
                date(2023, 12, 26),
                date(2024, 6, 22),
            ]
            + [date(2024, 10, 27), date(2024, 11, 26), date(2024, 12, 24)]
        )
        return start + timedelta(self.random.randrange(10))

    def _moment(self) -> datetime:
        midnight = datetime.combine(self._day(), datetime.min.time())
        return midnight + timedelta(hours=self.random.choice([0, 0, 12, 14 * 24]))

    def _shipment(self, shipment_id: str) -> dict:
        sample, order_date = self._mostly, self._day()
        due_date = order_date + timedelta(sample(range(2, 7), [-1, 1, 7]))
        delivery_dates = [due_date + timedelta(days) for days in (-1, 0, 0, 1, 2, 30)]
        return make_shipment(
            shipment_id,
            order_date=sample([order_date], [None, None, date.min, date(1582, 10, 10)]),
            expected_delivery_date=sample([due_date], [None, None, date.max]),
            actual_delivery_date=sample(
                [*delivery_dates, None, None], [date(1970, 1, 1), order_date]
            ),
            origin_city=sample(["Alder", "Alder", *self.CITIES], self.ODD_CITIES),
            destination_city=sample(self.CITIES, self.ODD_CITIES),
            origin_state=sample(["North", "South"], [None, "", "north"]),
            destination_state=sample(["North", "South", "East"], [None, ""]),
            distance_km=sample([100, 500, 900, 2200], [None, 0, -1, 9999]),
            carrier=sample(
                self.CARRIERS, [None, "", "swift", " Swift", "O'Hara {x}", "a\0b"]
            ),
            shipping_mode=sample(["Road", "Air"], [None, "", "road"]),
            shipment_weight_kg=sample(
                [1.0, 10.0, 25.5, 50.0], [None, NAN, -0.0, 0.0, 500.0, INF]
            ),
            delivery_status=sample(
                ["Delivered", "Delivered", "Booked"], [None, "Cancelled", ""]
            ),
        )

    def _line(self, line_id: int) -> dict:
        row = self._shipment(self._some_id())
        invalid_fields = self._mostly(
            [{}],
            [
                {"shipment_id": ""},
                {"order_date": "2023-02-29"},
                {"distance_km": "12 km"},
            ]
            + [{"actual_delivery_date": "2024-3-4"}, {"shipment_weight_kg": "1,5"}],
        )
        text = to_raw_line(row | invalid_fields)
        text = self._mostly(
            [text], [None, "", text[:40], text + "|", "|".join(SHIPMENT_COLUMNS)]
        )
        return line(
            line_id, text, self.random.choice(["a.txt", "A.txt", "b.txt"]), line_id % 7
        )

    def _update(self, update_id: int) -> dict:
        shipment_id = self._some_id()
        updated_at = self._moment()
        change_type = self._mostly(["upsert"] * 6 + ["delete"], ["DELETE", ""])
        row = (
            delete(update_id, shipment_id)
            if change_type == "delete"
            else self._shipment(shipment_id)
        )
        delay = timedelta(hours=self.random.choice([0, 1, 72, 72.001, 240]))
        metadata = {"update_id": update_id, "change_type": change_type}
        return (
            row
            | metadata
            | {"updated_at": updated_at, "received_at": updated_at + delay}
        )

    def _score(self, score_id: int) -> dict:
        value = self._mostly(
            [n / 20 for n in range(21)], [None, NAN, -0.0, -0.5, 1.5, INF]
        )
        version = self._mostly(["v1", "v2"], ["V1", "v3"])
        return score(score_id, self._some_id(), value, 0, version) | {
            "scored_at": self._moment()
        }

    def _report(self, report_id: int) -> dict:
        observed_at, sample = self._moment(), self._mostly
        return {
            "report_id": report_id,
            "city": sample(self.CITIES[:4], self.ODD_CITIES),
            "observed_at": sample([observed_at], [None]),
            "received_at": observed_at
            + timedelta(hours=self.random.choice([0, 24, 100])),
            "weather_severity_score": sample(
                [0.0, 0.2, 0.5, 1.0], [None, NAN, -1.0, 40.0]
            ),
            "weather_type": sample(
                ["Fog", "Rain", " storm ", "CLEAR"], [None, "Rian", "\tFog"]
            ),
        }

    def _traffic(self) -> float | None:
        return self.random.choice(
            [0.2, 0.25, 0.3, 0.6, 0.9, 1.0, 1.0, None, NAN, -1.0, 1.5]
        )

    def forest(self, trees: int = 5, max_depth: int = 3) -> list[dict]:
        """Generate forest nodes, including some with incomplete splits or dangling child ids."""
        thresholds = dict(zip(FEATURES, (500, 10.0, 0.5, 0.3, 0.2, 0.5, 0, 0)))
        nodes, invalid_ids = [], [None, 1001]

        def build_subtree(tree: int, depth: int, late_rate: float) -> int:
            node = {"node_id": 1000 - 3 * len(nodes), "tree_no": tree, "depth": depth}
            nodes.append(node)
            node["late_share"] = late_rate
            if depth < max_depth:
                feature = self.random.choice(
                    [*FEATURES, *["weather_severity_score"] * 4]
                )
                delta = self.random.uniform(0.5, 0.9) * min(late_rate, 1 - late_rate)
                node["split_feature"] = self._mostly([feature], [None, "colour"])
                node["threshold"] = self._mostly([thresholds[feature]], [None, NAN])
                node["left_id"] = self._mostly(
                    [build_subtree(tree, depth + 1, late_rate - delta)], invalid_ids
                )
                node["right_id"] = self._mostly(
                    [build_subtree(tree, depth + 1, late_rate + delta)], invalid_ids
                )
            return node["node_id"]

        for tree in range(trees):
            build_subtree(tree, 0, self.random.uniform(0.5, 0.65))
        return self.random.sample(nodes, len(nodes))
