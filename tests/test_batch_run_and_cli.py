import csv
import logging
import re

import pytest

from meterlake import TripStore, prepare
from meterlake.cli import main
from meterlake.errors import MissingInputError, NotEnoughTripsError
from meterlake.jobs.batch_run import list_outputs, run_batch
from meterlake.models.fares import FareModel
from meterlake.models.segments import SegmentModel
from meterlake.operators.reports import REPORTS
from meterlake.sources.report_files import ReportFolder
from meterlake.sources.tables import enriched_trips, table_path
from tests.comparison import assert_same_rows
from tests.records import CSV_HEADER, make_csv_line, make_df, make_trip, values


def read_csv_rows(directory):
    (file,) = directory.glob("*.csv")
    return list(csv.reader(file.read_text(encoding="utf-8").splitlines()))


def test_batch_run_overwrites_previous_outputs(
    spark, small_tables, empty_tables, tmp_path, caplog
):
    TripStore(spark, str(tmp_path / "enriched_trips")).replace(
        prepare(make_df(spark, [make_trip("1999-01-01 08:00")]))
    )
    (tmp_path / "hourly_demand").mkdir()
    (tmp_path / "hourly_demand" / "part-stale.csv").write_text(
        "pickup_hour,trip_count\n8,1\n"
    )

    with caplog.at_level(logging.INFO, "meterlake"):
        outputs = run_batch(
            spark, table_path(small_tables, "trips"), None, str(tmp_path)
        ).collect()

    trips = enriched_trips(spark, small_tables)
    valid_count = trips.count()
    trips_covered = {output.output_name: output.trips_covered for output in outputs}
    assert len(trips_covered) == 10 and trips_covered["ml_summary"] is None
    assert (
        trips_covered["enriched_trips"]
        == trips_covered["hourly_demand"]
        == valid_count
        > trips_covered["cluster_profiles"]
        > 0.9 * valid_count
    )
    assert (
        f"kept {valid_count}" in caplog.text
        and "k=6: silhouette" in caplog.text
        and "importances" in caplog.text
    )
    for report in REPORTS:
        assert_same_rows(
            ReportFolder(spark, str(tmp_path)).read(report.name, report.schema),
            report.of_trips(trips),
        )
        _, *rows = read_csv_rows(tmp_path / report.name)
        assert [int(row[-1]) for row in rows] == list(range(1, len(rows) + 1))
    assert "avg_fare_$" in read_csv_rows(tmp_path / "cluster_profiles")[0]
    _, kmeans_summary, forest_summary = (
        "|".join(line) for line in read_csv_rows(tmp_path / "ml_summary")
    )
    assert re.fullmatch(
        r"K-Means Clustering\|k=[2-6]\|Silhouette = 0\.\d{4}", kmeans_summary
    )
    assert re.fullmatch(
        r"Random Forest Reg\.\|Fare Prediction\|RMSE=\$\d+\.\d\d, MAE=\$\d+\.\d\d, R²=0\.\d{4}",
        forest_summary,
    )

    run_metrics = {
        directory.name: read_csv_rows(directory)
        for directory in (tmp_path / "run_figures").iterdir()
    }
    assert run_metrics["row_counts"][1][1] == str(valid_count)
    assert [
        len(run_metrics[name]) - 1
        for name in ("segment_scores", "fare_errors", "fare_importances")
    ] == [5, 1, 6]

    with pytest.raises(NotEnoughTripsError):
        run_batch(spark, table_path(empty_tables, "trips"), None, str(tmp_path))
    assert values(list_outputs(spark, str(tmp_path)), "row_count") == [0] * 10
    assert len(read_csv_rows(tmp_path / "run_figures" / "fare_importances")) == 1
    for model_cls, name in ((FareModel, "fare_model"), (SegmentModel, "segments.json")):
        with pytest.raises(MissingInputError, match="withdrawn"):
            model_cls.load(spark, str(tmp_path / name))


@pytest.fixture
def meterlake(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the captured stdout and stderr."""
    monkeypatch.setattr("meterlake.cli.build_session", lambda master: spark)

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_cli_maintains_trip_store(meterlake, tmp_path):
    csv_path = tmp_path / "trips.csv"
    store_args = ("--store", tmp_path / "store")
    csv_path.write_text(
        "\n".join(
            [
                CSV_HEADER,
                make_csv_line(),
                make_csv_line(pickup="2023-01-11 08:00:00", total_amount=70),
            ]
        )
    )
    funnel_output = meterlake(
        "check",
        "--csv",
        csv_path,
        "--quarantine",
        tmp_path / "rejects",
        "--max-amount",
        50,
    )
    assert re.search(r"amount *\|2 *\|1 *\|1", funnel_output)
    for name in ("first", "first", "second"):
        meterlake("append", *store_args, "--csv", csv_path, "--name", name)
    assert re.search(
        r"2023-01-11 *\|2 *\|1 *\|2 *\|140.0", meterlake("compact", *store_args)
    )
    meterlake(
        "reload",
        *store_args,
        "--csv",
        csv_path,
        "--first",
        "2023-01-11",
        "--last",
        "2023-01-11",
        "--max-amount",
        50,
    )
    assert "|30.0" in meterlake(
        "sql", *store_args, "SELECT sum(total_amount) FROM taxi_trips"
    )
    meterlake(
        "report", *store_args, "--output", tmp_path / "reports", "--last", "2023-01-10"
    )
    assert re.search(
        r"Credit Card *\|total_revenue *\|30.0",
        meterlake("charts", "--reports", tmp_path / "reports"),
    )


def test_cli_runs_streams_and_named_queries(spark, meterlake, odd_tables, tmp_path):
    meterlake(
        "stream",
        "revenue",
        "--source",
        table_path(odd_tables, "trip_feed"),
        "--output",
        tmp_path,
    )
    assert read_csv_rows(tmp_path / "revenue_by_payment")[0][0] == "payment_description"
    meterlake(
        "--save", tmp_path / "funnel", "query", "cleaning_funnel", "--data", odd_tables
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 5


def test_cli_prints_single_line_errors(meterlake, tmp_path):
    error_output = meterlake(
        "run",
        "--parquet",
        tmp_path / "a",
        "--csv",
        tmp_path / "b",
        "--output",
        tmp_path,
        status=1,
    )
    assert re.fullmatch(r"meterlake: .*/a .*/b\n", error_output)
    assert "revenue_by_payment" in meterlake("charts", "--reports", tmp_path, status=1)
    assert "--zones" in meterlake(
        "stream", "borough-speed", "--source", tmp_path, "--output", tmp_path, status=1
    )
    assert "PATH_NOT_FOUND" in meterlake(
        "query", "hourly_demand", "--data", tmp_path, status=1
    )
