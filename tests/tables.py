"""Helpers for building test rows and writing them to a directory of fleet tables."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hangarcast.sources import schemas
from tests.compare import TABLES


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each table in `data_dir`. Omitted tables get no rows; omitted columns are null."""
    for name in TABLES:
        table = pa.Table.from_pylist(
            rows_by_table.pop(name, []), to_arrow_schema(getattr(schemas, name.upper()))
        )
        Path(data_dir, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, Path(data_dir, f"{name}.parquet", f"part-{uuid.uuid4().hex}.parquet")
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(data_dir)


def write_landing_files(landing_dir: Path, files: list[dict]) -> None:
    """Write each `sensor_files` row as a file in `landing_dir`."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        (landing_dir / file["file_name"]).write_bytes(file["content"].encode())


def _parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def reading(aircraft_id, timestamp, value, file_name=None, landed="2024-04-01") -> dict:
    return {
        "aircraftid": aircraft_id,
        "file_name": file_name or f"flight-{aircraft_id}.csv",
        "date": _parse_timestamp(timestamp),
        "value": value,
        "landed_at": _parse_timestamp(landed),
    }


def sensor_file(name, content, landed="2024-06-02") -> dict:
    return {
        "file_name": name,
        "landed_at": _parse_timestamp(landed),
        "content": content,
    }


def figures(
    aircraft_id, day, cycles=1, hours=2.0, delay_minutes=0, loaded="2024-04-01"
) -> dict:
    return {
        "aircraftid": aircraft_id,
        "timeid": date.fromisoformat(day),
        "flightcycles": cycles,
        "flighthours": hours,
        "delayedminutes": delay_minutes,
        "loaded_at": _parse_timestamp(loaded),
    }


def interruption(
    aircraft_id, start_time, subsystem="3453", recorded="2024-04-01"
) -> dict:
    return {
        "event_id": uuid.uuid4().int >> 70,
        "aircraftregistration": aircraft_id,
        "starttime": _parse_timestamp(start_time),
        "subsystem": subsystem,
        "recorded_at": _parse_timestamp(recorded),
    }


def logged_score(
    aircraft_id, day, score, family="random_forest", scored="2024-04-01"
) -> dict:
    return {
        "aircraftid": aircraft_id,
        "timeid": date.fromisoformat(day),
        "family": family,
        "score": score,
        "scored_at": _parse_timestamp(scored),
    }


def run(
    run_id, experiment, batch_id, seq, family=None, pr_auc=None, **overrides
) -> dict:
    return {
        "run_id": run_id,
        "experiment": experiment,
        "batch_id": batch_id,
        "run_name": family or "best models",
        "family": family,
        "seq": seq,
        "status": "finished",
        "started_at": datetime(2024, 2, 1 + seq % 28),
        "params": {},
        "area_under_pr": pr_auc,
        "best_model": False,
        **overrides,
    }


def logistic_model(run_id, weights, name=None, version=None) -> dict:
    metadata = {
        "run_id": run_id,
        "family": "logistic_regression",
        "name": name,
        "version": version,
    }
    return {**metadata, "weights": weights, "nodes": []}


def tree_model(run_id, nodes, name=None, version=None, family="decision_tree") -> dict:
    """Build a `saved_models` row. Each node is (tree, node, feature, threshold, negatives, positives)."""
    metadata = {"run_id": run_id, "family": family, "name": name, "version": version}
    return {
        **metadata,
        "weights": [],
        "nodes": [dict(zip(schemas.TREE_NODE.names, node)) for node in nodes],
    }
