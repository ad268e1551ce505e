"""Tests for delivering staged sandbox files to the landing area."""

from unittest import mock

from sessionweave.sources.files import FileSystem
from sessionweave.sources.sandbox import Sandbox
from tests.support.compare import to_multiset
from tests.support.tables import RUN_DATE


def test_staged_files_are_listed_once_regardless_of_file_count(spark):
    header = "device_id,timestamp,event,product"
    sandbox = Sandbox(spark)
    rows = [
        (f"{n}.csv", line_no, line)
        for n in range(6)
        for line_no, line in enumerate([header, f"d,{n},a,p"], 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_path string, line_no bigint, line string"
    )
    with mock.patch.object(
        FileSystem, "glob", autospec=True, side_effect=FileSystem.glob
    ) as glob_spy:
        landed_files = sandbox.land(sandbox.hold_text(lines_df, RUN_DATE))
    assert glob_spy.call_count == 1
    assert to_multiset(
        sandbox.landing.read(landed_files).select("timestamp")
    ) == to_multiset((n,) for n in range(6))
