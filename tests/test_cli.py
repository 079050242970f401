import shlex

import pytest

from fairtouch.cli import main
from fairtouch.sources.csv_files import read_paths, read_reports
from fairtouch.sources.tables import read_table, table_path
from tests.support import assert_same_rows, data_dir, count_parquet_rows

OPTIONS = (
    "--hold 2024-01-03 --start 2024-01-10 --finish 2024-01-25 --goals 1,2 --products cards "
    "--platforms ga,dcm --mode true --depth ad"
)


def run(command, input_path, output_path):
    main(
        [
            *shlex.split(command),
            "--input",
            str(input_path),
            "--output",
            str(output_path),
        ]
    )


def test_attribution_job_reads_exported_paths(spark, tmp_path):
    paths_dir = str(tmp_path / "paths")
    reports_dir = str(tmp_path / "reports")
    run(
        f"export-paths {OPTIONS}",
        table_path(data_dir("sf0.001"), "touch_events"),
        paths_dir,
    )
    run("attribute-paths --grain Day", paths_dir, reports_dir)
    totals = (
        read_reports(spark, reports_dir)
        .groupBy("report")
        .sum("shapley_value")
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx(
        [read_paths(spark, paths_dir).count()] * 3
    )


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        (f"attribute-events {OPTIONS} --grain month", "touch_events", "general/*.csv"),
        ("export-histories --start 2024-01-10", "tagged_histories", "open/*.csv"),
        ("ingest", "touch_events", "accepted/event_date=*"),
        (
            "backfill --first-week 2024-01-08 --weeks 1",
            "touch_events",
            "*=2024-01-08/*.csv",
        ),
        ("apply touch-dates", "conversion_paths", "report/*/part=2024-01"),
        ("stream-paths --grain day", "conversion_paths", "reports/*/part=2024-01"),
        ("stream-events post-click --goals 1,2", "touch_events", "matches/*/*.parquet"),
    ],
)
def test_job_writes_output(spark, tmp_path, command, table, written):
    read_table(spark, data_dir("sf0.001"), table).write.parquet(str(tmp_path / "in"))
    run(command, tmp_path / "in", tmp_path / "out")
    assert list((tmp_path / "out").glob(written))


def test_runs_query_by_name(spark, tmp_path):
    run("query event_type_attribution", data_dir("sf0.001"), tmp_path)
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "channels",
        "shapley_value",
    ]


@pytest.mark.parametrize(
    ("query", "written"),
    [
        ("bot_filtered_attribution", "robots"),
        ("open_journey_audience", "audiences/list=cards"),
        ("approx_source_reach", "reach"),
        ("touch_credit_table", "touch-credit/quarantine"),
        ("decode_tagged_history", "history-events/quarantine"),
    ],
)
def test_query_writes_to_output_dir_idempotently(spark, tmp_path, query, written):
    counts = []
    for _ in range(2):
        run(f"query {query}", data_dir("sf0.01"), tmp_path)
        counts.append(count_parquet_rows(tmp_path, [written]))
    assert counts[0] == counts[1] > 0


def test_saved_model_reproduces_open_path_scores(spark, tmp_path):
    run("query conversion_propensity", data_dir("sf0.001"), tmp_path / "fit")
    assert count_parquet_rows(tmp_path, ["fit/quality"]) == 4
    input_path = table_path(data_dir("sf0.001"), "open_paths")
    run(f"score --model {tmp_path}/fit/model", input_path, tmp_path)
    expected_df = spark.read.parquet(f"{tmp_path}/fit/result").filter("NOT converted")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores"), expected_df.select("path_id", "score")
    )


@pytest.mark.parametrize("export", ["export-paths", "deliver-paths"])
def test_streaming_job_reads_exported_paths(spark, tmp_path, export):
    run(
        f"{export} {OPTIONS}",
        table_path(data_dir("sf0.001"), "touch_events"),
        tmp_path / "paths",
    )
    run("stream-paths --grain day --format csv", tmp_path / "paths", tmp_path / "out")
    assert (
        count_parquet_rows(tmp_path, ["out/reports"])
        > 0
        == count_parquet_rows(tmp_path, ["out/quarantine"])
    )


def test_populates_store_and_erases_users(spark, tmp_path, capsys):
    events_path, links_path = (
        table_path(data_dir("sf0.001"), t) for t in ("touch_events", "identity_links")
    )
    run(f"store-erasable --links {links_path}", events_path, tmp_path)
    run("erase", links_path, tmp_path)
    assert (
        f"'links': {spark.read.parquet(links_path).count()}" in capsys.readouterr().out
    )
    assert (
        count_parquet_rows(tmp_path, ["links"])
        == 0
        < count_parquet_rows(tmp_path, ["events"])
    )


def test_delivered_files_are_attributed(spark, tmp_path):
    (tmp_path / "paths.csv").write_text("timeline,user_pathR\n0,A\nsoon,B")
    run("attribute-deliveries --grain day", tmp_path / "paths.csv", tmp_path / "out")
    assert (
        count_parquet_rows(tmp_path, ["out/account"]),
        count_parquet_rows(tmp_path, ["out/quarantine"]),
    ) == (2, 1)


def test_strict_mode_fails_on_unknown_platform(spark, tmp_path):
    events_path = table_path(data_dir("sf0.001"), "touch_events")
    with pytest.raises(ValueError, match="unknown platform"):
        run(
            f"attribute-events {OPTIONS} --grain day --strict",
            events_path,
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (OPTIONS.replace("--depth ad", ""), "--depth"),
        (OPTIONS.replace("ga,dcm", "crm"), "unknown platforms"),
        (OPTIONS.replace("01-25", "01-09"), "order"),
    ],
)
def test_invalid_options_exit_before_writing_output(
    tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        run(f"export-paths {options}", "unused", tmp_path / "out")
    assert complaint in capsys.readouterr().err.splitlines()[-1]
    assert not (tmp_path / "out").exists()
