"""Tests for reading a delivery of many small files."""

from sessionweave.sources.landing import LandingArea
from sessionweave.sources.raw_csv import read_raw_files
from tests.support.compare import to_multiset, get_physical_plan
from tests.support.tables import RUN_DATE
from tests.support.work import measured


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    n_files = 100 + 4 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        (tmp_path / f"{i}.csv").write_text(
            f"device_id,timestamp,event,product\nd,{i},a,p\n"
        )
    with measured(spark) as metrics:
        assert (
            read_raw_files(spark.newSession(), map(str, tmp_path.iterdir())).count()
            == n_files
        )
    assert metrics.most_tasks < n_files / 2


def test_detects_headers_without_sorting_lines(spark, tmp_path):
    (tmp_path / "usual.csv").write_text(
        "device_id,timestamp,event,product\n" + "d,1,a,p\n" * 100
    )
    (tmp_path / "reversed.csv").write_text(
        "product,event,timestamp,device_id\n" + "p,a,1,d\n" * 100
    )
    with measured(spark) as metrics:
        df = read_raw_files(spark, map(str, tmp_path.iterdir()))
    assert metrics.held_rows == 0
    assert to_multiset(df.drop("file_path")) == {("d", 1, "a", "p"): 200}


def test_parses_paths_per_row_only_to_derive_arrival_date_or_exclude_nested_files(
    spark, tmp_path
):
    landing = LandingArea(spark, str(tmp_path))
    valid_file, nested_file = (
        f"{landing.folder(RUN_DATE)}/{name}" for name in ("x.csv", "folder.csv/y.csv")
    )
    for file in (valid_file, nested_file):
        landing.fs.write_bytes(file, b"device_id,timestamp,event,product\nd,1,a,p\n")
    assert "substring_index" not in get_physical_plan(
        landing.read([valid_file]).select("device_id")
    )
    for files in ([valid_file], [valid_file, nested_file]):
        assert to_multiset(landing.read(files).select("arrival_date")) == {
            (RUN_DATE,): 1
        }
