"""Simple, unoptimized Python reference implementations for logic that SQL cannot express."""

import csv
import io
import json
import math
import re
import statistics
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from airloom.domain import HOUR_COLUMNS, HOURS, WEATHER_CODES

_ID_COLUMNS = {
    ("air", "stations"): "CODIGO_CORTO",
    ("meteo", "stations"): "CÓDIGO_CORTO",
    ("traffic", "stations"): "id",
}


def number(text: str | None) -> float | None:
    if text and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" "), re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    if number(text) is None or (value := Decimal(text)) != value.to_integral_value():
        return None
    return int(value) if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_coordinate(text: str | None) -> float | None:
    return number(text and text.replace(",", "."))


def get_current_files(files: list[dict]) -> list[dict]:
    sorted_files = sorted(files, key=lambda file: file["file_id"])
    return list(
        {
            (f["snapshot_id"], f["category"], f["file_name"]): f for f in sorted_files
        }.values()
    )


def records(file: dict) -> list[dict] | None:
    """Parse a file into records, dropping empty fields. Return None if the file cannot be parsed."""
    file_type = file["category"], file["kind"]
    try:
        text = file["payload"].decode(
            errors="ignore" if file_type == ("traffic", "stations") else "strict"
        )
        text = text.removeprefix("\N{BYTE ORDER MARK}")
        if file_type == ("meteo", "measure"):
            parsed = _parse_json_records(text)
        elif file_type == ("traffic", "measure"):
            parsed = _parse_xml_records(text)
        else:
            parsed = _parse_csv_records(text, _ID_COLUMNS.get(file_type, "ESTACION"))
    except (ValueError, ElementTree.ParseError):
        return None
    return parsed and [
        {name: value for name, value in record.items() if value} for record in parsed
    ]


def _parse_json_records(text: str) -> list[dict] | None:
    document = json.loads(text, parse_int=str, parse_float=str, parse_constant=str)
    if isinstance(document, dict) and isinstance(document.get("records"), list):
        return [item if isinstance(item, dict) else {} for item in document["records"]]
    return None


def _parse_xml_records(text: str) -> list[dict] | None:
    root = ElementTree.fromstring(text)
    header = {"fecha_hora": root.findtext("fecha_hora")}
    return (
        [{child.tag: child.text for child in pm} | header for pm in root.findall("pm")]
        if root.tag == "pms"
        else None
    )


def _parse_csv_records(text: str, id_column: str) -> list[dict] | None:
    lines = [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if ";".join(line).strip(" \t")
    ]
    return (
        [dict(zip(lines[0], line)) for line in lines[1:]]
        if lines and id_column in lines[0]
        else None
    )


def enumerate_records(files: list[dict], kind: str, *categories: str):
    for file in files:
        if file["kind"] == kind and file["category"] in categories:
            for record_no, record in enumerate(records(file) or [], 1):
                yield file | {"record_no": record_no}, record


def parse_readings(files: list[dict], kind: str, *categories: str) -> list[dict]:
    """Unpivot the files' wide rows into hourly readings, including every column the queries return."""
    rows = []
    for file, record in enumerate_records(files, kind, *categories):
        row = file | wide_row(record)
        try:
            day_start = (
                datetime(row["ano"], row["mes"], row["dia"])
                if 1900 <= row["ano"] <= 2200
                else None
            )
        except (TypeError, ValueError):
            day_start = None
        for hour in HOURS:
            ts = day_start and day_start + timedelta(hours=hour)
            value = number(row[f"h{hour:02d}"])
            flag = row[f"v{hour:02d}"]
            rows.append(
                row | {"hora": hour, "ts": ts, "valor": value, "validacion": flag}
            )
    return rows


def wide_row(record: dict) -> dict:
    int_fields = {
        name: parse_integer(record.get(name.upper()), 32)
        for name in "provincia municipio magnitud ano mes dia".split()
    }
    string_fields = {
        name: record.get(name.upper()) for name in ["punto_muestreo", *HOUR_COLUMNS]
    }
    return (
        int_fields | string_fields | {"estacion": parse_integer(record.get("ESTACION"))}
    )


def station_row(record: dict) -> dict:
    weather_flags = {
        f"{name}_{code}": record.get(f"{name.upper()} ({code})")
        for name, code in WEATHER_CODES.items()
    }
    location = {
        name: record.get(name.upper()) for name in ("altitud", "longitud", "latitud")
    }
    code = parse_integer(record.get("CODIGO_CORTO") or record.get("CÓDIGO_CORTO"))
    return (
        weather_flags
        | location
        | {"codigo_corto": code, "nombre": record.get("ESTACION")}
    )


def sensor_row(record: dict) -> dict:
    return record | {name: parse_integer(record.get(name)) for name in ("id", "idelem")}


def build_snapshot_tables(files: list[dict], snapshot_id: str) -> dict[str, list[dict]]:
    """Build the feed and catalogue table rows that loading a snapshot's files would produce."""
    files = sorted(
        (f for f in get_current_files(files) if f["snapshot_id"] == snapshot_id),
        key=lambda f: f["file_id"],
    )
    snapshot_fields = {"snapshot_ts": datetime.strptime(snapshot_id, "%Y%m%d_%H%M%S")}
    sources = {
        "air_feed": ("measure", "air", wide_row),
        "weather_feed": ("measure", "meteo", wide_row),
        "traffic_feed": ("measure", "traffic", sensor_row),
        "air_stations": ("stations", "air", station_row),
        "weather_stations": ("stations", "meteo", station_row),
        "traffic_sensors": ("stations", "traffic", sensor_row),
    }
    return {
        table: [
            convert(record) | snapshot_fields | {"row_id": row_id}
            for row_id, (_, record) in enumerate(
                enumerate_records(files, kind, category)
            )
        ]
        for table, (kind, category, convert) in sources.items()
    }


def prediction(trees: list[list[dict]], features: dict) -> float:
    def predict_tree(tree: list[dict]) -> float:
        node = tree[0]
        while node["feature"] is not None:
            node = tree[
                (
                    node["left_node"]
                    if features[node["feature"]] <= node["threshold"]
                    else node["right_node"]
                )
            ]
        return node["leaf_value"]

    return statistics.fmean(map(predict_tree, trees))


def rmse(errors) -> float:
    return math.sqrt(statistics.fmean(error**2 for error in errors))
