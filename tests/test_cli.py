from collections.abc import Sequence
from datetime import datetime

from airloom import cli
from airloom.models.trees import ForestSettings
from airloom.queries import get_all_queries, monitoring
from tests.compare import assert_same_rows


def test_help_lists_every_query_as_a_subcommand():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in [*get_all_queries(), "take_in_files"])


def test_passes_options_to_query_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "alert_details",
            small_dir,
            "--as-of",
            "2026-03-31T12:00",
            "--days",
            "2",
            "--save",
            output_path,
        ]
    )
    expected = monitoring.alert_details(spark, small_dir, datetime(2026, 3, 31, 12), 2)
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_parses_station_list_and_forest_settings_options(spark):
    def query(
        spark,
        data_dir: str,
        stations: Sequence[int] | None = None,
        settings: ForestSettings = ForestSettings(),
    ):
        """Record the arguments of each call."""
        calls.append((data_dir, stations, settings))
        return spark.range(0)

    calls = []
    parser = cli.build_parser({"query": query})
    cli.main(["query", "tables"], parser)
    cli.main(
        [
            "query",
            "tables",
            "--stations",
            "4",
            "8",
            "--max-depth",
            "9",
            "--input-share",
            "0.5",
        ],
        parser,
    )
    custom_settings = ForestSettings(max_depth=9, input_share=0.5)
    assert calls == [
        ("tables", None, ForestSettings()),
        ("tables", [4, 8], custom_settings),
    ]
