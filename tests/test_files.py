"""Tests for parsing and archiving landed files, validated against pure-Python reference parsers."""

import hashlib
import os
from datetime import datetime
from fnmatch import fnmatchcase
from pathlib import Path

import pytest

from airloom.domain import CAPABILITY_COLUMNS, TRAFFIC_COLUMNS
from airloom.plans.intake import take_in_files
from airloom.queries import files as queries
from airloom.queries.streams import stream_ingest
from airloom.sources.landed import FILE_PATTERNS
from airloom.sources.published import PublishedSet
from tests import plain
from tests.builders import (
    make_df,
    make_landed_file,
    read_table,
    stopped_before_commit,
    write_tables,
)
from tests.compare import assert_same_rows

# Synthetic payloads that are intentionally malformed or exercise parser edge cases.
EDGE_CASE_PAYLOADS = {
    ("air", "measure"): [
        "\N{BYTE ORDER MARK}V01;H01;DIA;MES;ANO;MAGNITUD;ESTACION\r\n\r\nV ;1,5;31;12;2025;12;103.0\r\n \t\r\nV;4",
        '\n"ESTACION";ANO;MES;DIA;MAGNITUD;H24;V24\r9007199254740993;2025;12;31;12;" 7 ";V;extra\r;;\r',
        "estacion;H01\n1;2\n",
        "ESTACION;H01",
        b"ESTACION;V01\n1;\xff\n",
        "",
    ],
    ("air", "stations"): [
        'CODIGO_CORTO;ESTACION;LATITUD\n1;"a;b ""c""";40,5\n2;"two\nlines";x\n3;5" pipe;1\n4;"";2\n5;"cut;40',
        'CODIGO_CORTO;ESTACION\n6;"' + 'long ""name"" ' * 4000 + '"\n',
    ],
    ("meteo", "stations"): [
        "CÓDIGO_CORTO;VV (81);DV (82);T (83);HR (86);PB (87);P (89)\n1;X;X;X;X;X;X\n2;X;X;X;X;X;x\n3",
    ],
    ("traffic", "stations"): [
        b"i\xffd;nombre;cod_cent\n1;Ca\xf1ada \xc3\xb1 \xef\xbf\xbd;007\n",
        "ID;nombre\n1;a\n",
    ],
    ("meteo", "measure"): [
        '{"records": [{"ESTACION": 104.0, "MAGNITUD": 83, "ANO": 2026, "MES": "3", "DIA": 1, "H01": -1.5e1,'
        ' "V01": "V", "H02": null, "V02": "", "x": {"y": [1]}}, null, 3, {}, {"estacion": 5}], "total": 5}',
        '{"records": []}',
        '{"records": [{"ESTACION": 1}]} and more',
        '{"records": [{"ESTACION": 1}], "total":',
        '{"records": [{"ESTACION": 1}]',
        '[{"records": [{"ESTACION": 1}]}]',
        '{"records": {"ESTACION": 1}}',
        "{'records': []}",
        '{"rows": []}',
        "",
    ],
    ("traffic", "measure"): [
        '<?xml version="1.0"?>\n<!-- c --><pms v="1"><pm/><pm><idelem>5.0</idelem><carga/><x><carga>1</carga></x></pm>'
        "<fecha_hora>1/4/2026 3:59:59</fecha_hora><z><pm/></z><pm><carga><![CDATA[-1]]></carga></pm></pms>\n",
        "<pms><pm><idelem>7</idelem></pm></pms>",
        "<pms/>",
        "<other><pm><idelem>7</idelem></pm></other>",
        "<pmsx><pm/></pmsx>",
        "<pms><pm><idelem>7</idelem></pm>",
        "<pms><pm/></pms><pms><pm/></pms>",
        "<pms><pm><n>a & b</n></pm></pms>",
        "",
    ],
}


@pytest.fixture(scope="module")
def files(medium_dir) -> list[dict]:
    edge_cases = [
        (*file_type, payload)
        for file_type, payloads in EDGE_CASE_PAYLOADS.items()
        for payload in payloads
    ]
    rows = [
        make_landed_file(2**40 + index, *file) for index, file in enumerate(edge_cases)
    ]
    rows += [
        make_landed_file(
            -1, "air", "measure", "ESTACION\n1\n", snapshot_id="20260231_000000"
        ),
        make_landed_file(
            -2,
            "air",
            "measure",
            "ESTACION\n2\n",
            snapshot_id="20260401_030559",
            file_name="same",
        ),
        make_landed_file(-3, "air", "measure", "ESTACION\n3\n", file_name="same"),
        make_landed_file(-4, "air", "measure", "ESTACION\n4\n", file_name="Same"),
    ]
    return rows + read_table(medium_dir, "landed_files").to_pylist()


@pytest.fixture(scope="module")
def data_dir(spark, files, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("landed"), landed_files=files)


def build_expected_archive(files: list[dict]) -> list[dict]:
    objects = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        if file["kind"] != "archive" and file["snapshot_id"] != "20260231_000000":
            snapshot_ts = datetime.strptime(file["snapshot_id"], "%Y%m%d_%H%M%S")
            path = f"{file['category']}/{snapshot_ts:year=%Y/month=%m/day=%d/time=%H%M}/{file['file_name']}"
            metadata = {
                "n_bytes": len(file["payload"]),
                "sha256": hashlib.sha256(file["payload"]).hexdigest(),
            }
            objects[path] = (
                file | metadata | {"object_path": path, "snapshot_ts": snapshot_ts}
            )
    return list(objects.values())


def test_air_csv(spark, files, data_dir):
    assert_same_rows(
        queries.scan_air_csv(spark, data_dir),
        plain.parse_readings(plain.get_current_files(files), "measure", "air"),
    )


def test_weather_json(spark, files, data_dir):
    expected = plain.parse_readings(plain.get_current_files(files), "measure", "meteo")
    assert_same_rows(queries.scan_weather_json(spark, data_dir), expected)


def test_traffic_xml(spark, files, data_dir):
    def parse_hour(text):
        try:
            return datetime.strptime(text or "", "%d/%m/%Y %H:%M:%S").replace(
                minute=0, second=0
            )
        except ValueError:
            return None

    expected = [
        file
        | {
            "fecha": parse_hour(record.get("fecha_hora")),
            "idelem": plain.parse_integer(record.get("idelem")),
        }
        | {name: plain.number(record.get(name)) for name in TRAFFIC_COLUMNS}
        for file, record in plain.enumerate_records(
            plain.get_current_files(files), "measure", "traffic"
        )
    ]
    assert_same_rows(queries.scan_traffic_xml(spark, data_dir), expected)


def parse_coordinates(row: dict) -> dict:
    return row | {
        name: plain.parse_coordinate(row.get(name)) for name in ("longitud", "latitud")
    }


def test_station_catalogs(spark, files, data_dir):
    expected = []
    for file, record in plain.enumerate_records(
        plain.get_current_files(files), "stations", "air", "meteo"
    ):
        row = parse_coordinates(plain.station_row(record))
        capable = (
            all(row[name] == "X" for name in CAPABILITY_COLUMNS)
            if file["category"] == "meteo"
            else None
        )
        expected.append(
            file | row | {"altitud": plain.number(row["altitud"]), "capable": capable}
        )
    assert_same_rows(queries.scan_station_catalogs(spark, data_dir), expected)


def test_traffic_catalog_keeps_records_with_invalid_encoding(spark, files, data_dir):
    records = plain.enumerate_records(
        plain.get_current_files(files), "stations", "traffic"
    )
    expected = [
        file | parse_coordinates(plain.sensor_row(record)) for file, record in records
    ]
    assert_same_rows(queries.scan_traffic_catalog_lenient(spark, data_dir), expected)


def test_archives_for_required_years_are_unioned_by_name(
    spark, files, data_dir, workspace
):
    required_files = [
        file
        for file in plain.get_current_files(files)
        if file.get("file_year") in (2025, 2026)
    ]
    combined_df = queries.union_archives(spark, data_dir, workspace.root)
    assert_same_rows(
        combined_df, plain.parse_readings(required_files, "archive", "air", "meteo")
    )
    tables = PublishedSet(spark, workspace.path("combined_archives")).read()
    assert_same_rows(
        tables["air"], plain.parse_readings(required_files, "archive", "air")
    )
    assert_same_rows(
        tables["weather"], plain.parse_readings(required_files, "archive", "meteo")
    )


def test_stream_ingests_every_fetch_and_reports_unreadable_files(
    spark, files, data_dir, workspace
):
    valid_rows = [
        row
        for row in plain.parse_readings(files, "measure", "air", "meteo")
        if row["validacion"] == "V"
        and None not in (row["estacion"], row["magnitud"], row["ts"])
    ]
    assert_same_rows(stream_ingest(spark, data_dir, workspace.root), valid_rows)
    feed_files = [
        file
        for file in files
        if file["kind"] == "measure" and file["category"] != "traffic"
    ]
    unreadable_files = [file for file in feed_files if plain.records(file) is None]
    assert_same_rows(
        workspace.unreadable_files.read().drop("problem"), unreadable_files
    )


def test_selects_latest_file_per_pattern(spark, files, data_dir):
    expected = []
    for pattern in FILE_PATTERNS:
        matches = [file for file in files if fnmatchcase(file["file_name"], pattern)]
        latest = max(matches, key=lambda file: (file["modified_at"], file["file_id"]))
        expected.append(
            latest
            | {
                "pattern": pattern,
                "n_bytes": len(latest["payload"]),
                "n_matches": len(matches),
            }
        )
    assert_same_rows(queries.scan_latest(spark, data_dir), expected)


def test_unmatched_pattern_logs_error(spark, tmp_path, caplog):
    air_file = make_landed_file(1, "air", "measure", "", file_name="measure_air_x.csv")
    assert (
        queries.scan_latest(
            spark, write_tables(tmp_path, landed_files=[air_file])
        ).count()
        == 1
    )
    assert [
        record.args[0] for record in caplog.records if record.levelname == "ERROR"
    ] == list(FILE_PATTERNS[1:])


def test_archiving_is_idempotent_after_interrupted_write(
    spark, files, data_dir, workspace
):
    archive = workspace.raw_archive
    with stopped_before_commit(1):
        archive.store(make_df(spark, "landed_files", files[::2]))
    assert archive.newest_snapshot() is None

    for _ in range(2):
        assert_same_rows(
            queries.land_raw_snapshots(spark, data_dir, workspace.root),
            build_expected_archive(files),
        )
    assert archive.newest_snapshot() == "20260401_040506"
    assert archive.status()["20260401_040506"]["landed"] == ["air", "meteo"]
    assert archive.status()["20260401_030514"]["complete"]


def test_archive_excludes_uncommitted_files_from_aborted_write(spark, workspace):
    landed_df = make_df(
        spark, "landed_files", [make_landed_file(1, "air", "measure", "ESTACION")]
    )
    stale_task_dir = "_temporary/0/task_202604010305_0001_m_000000/category=air/year=2026/month=04/day=01/time=0305"
    landed_df.drop("category").write.parquet(
        f"{workspace.raw_archive}/{stale_task_dir}"
    )
    workspace.raw_archive.store(landed_df)
    assert workspace.raw_archive.objects().count() == 1


def test_snapshot_scan_prunes_other_partitions(spark, files, data_dir, workspace):
    expected = [
        file
        | {
            "time_key": "0305",
            "readable": records is not None,
            "n_records": len(records or []),
        }
        for file, records in (
            (file, plain.records(file)) for file in build_expected_archive(files)
        )
        if file["snapshot_id"] == "20260401_030514"
    ]
    assert_same_rows(queries.scan_snapshot(spark, data_dir, workspace.root), expected)
    assert queries.scan_snapshot(
        spark, data_dir, workspace.root, "20260402_000000"
    ).isEmpty()

    # Corrupt the files of all other snapshots so that any attempt to read them fails.
    other_paths = [
        path
        for path in Path(workspace.path("raw")).rglob("*.parquet")
        if "time=0305" not in path.parts
    ]
    assert other_paths
    for path in other_paths:
        path.write_bytes(b"ruined")
    assert len(workspace.raw_archive.objects(["20260401_030514"]).collect()) == len(
        expected
    )


def test_downloads_are_ingested_once_and_refetch_gets_higher_id(spark, tmp_path):
    def write_download(name: str, payload: bytes, mtime: int):
        path = tmp_path / "downloads" / "day=01" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(payload)
        os.utime(path, (mtime, mtime))

    def ingest():
        return take_in_files(
            spark, str(tmp_path / "downloads"), str(tmp_path / "landed")
        ).drop("modified_at")

    feed_name = "measure_air_20260401_030514.csv"
    archive_name = "archive_meteo_2025_north.csv"
    write_download(feed_name, b"col1,col2\n1,2", 20)
    write_download(archive_name, b"\xff", 10)
    write_download("notes.txt", b"x", 10)
    feed_metadata = ("20260401_030514", "air", "measure", None, feed_name)
    archive_row = (1, "", "meteo", "archive", 2025, archive_name, b"\xff")
    assert_same_rows(ingest(), [archive_row, (2, *feed_metadata, b"col1,col2\n1,2")])
    assert ingest().isEmpty()
    write_download(feed_name, b"retry", 30)
    assert_same_rows(ingest(), [(3, *feed_metadata, b"retry")])
