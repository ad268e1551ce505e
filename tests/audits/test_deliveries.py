"""Tests for the file delivery and device ID audits."""

from datetime import date

from sessionweave.audits.deliveries import copied_files, volume_alerts
from sessionweave.audits.devices import id_spellings
from sessionweave.schema import LOG_COLUMNS
from tests.support.compare import to_multiset


def test_duplicate_files_require_identical_row_multisets(spark):
    row_a = ("x", 1, None, "p")
    row_b = ("ab", 2, "c", "p")
    files = {
        "b original": [row_a, row_a, row_b],
        "c turned": [row_b, row_a, row_a],
        "a other counts": [row_a, row_b, row_b],
        "d part": [row_a, row_b],
        "e null moved": [("x", 1, "p", None), row_a, row_b],
        "f null as text": [("x", 1, "null", "p"), row_a, row_b],
        "g empty text": [("x", 1, "", "p"), row_a, row_b],
    }
    rows = [(*row, path) for path, file_rows in files.items() for row in file_rows]
    logs_df = spark.createDataFrame(rows, [*LOG_COLUMNS, "file_path"])
    assert to_multiset(copied_files(logs_df)) == {("c turned", "b original", 3): 1}


def test_volume_alerts_flag_missing_low_and_high_days(spark):
    volumes = {
        "steady": [100] * 10,
        "uneven": [100, 100, 0, 100, 49, 201, 100, 50, 200, 100],
        "outage": [200] * 2,
        "small": [49] * 9,
        "tiny": [1, 1, 3, *[1] * 7],
    }
    rows = [
        (product, date(2021, 4, day))
        for product in volumes
        for day, n in enumerate(volumes[product], 1)
        for _ in range(n)
    ]
    alerts = volume_alerts(
        spark.createDataFrame(rows, ["product", "arrival_date"])
    ).collect()
    assert to_multiset(
        (alert.product, alert.arrival_date.day, alert.status) for alert in alerts
    ) == to_multiset(
        [
            ("uneven", 3, "missing"),
            ("uneven", 5, "low"),
            ("uneven", 6, "high"),
            *(("outage", day, "missing") for day in range(3, 11)),
            ("small", 10, "missing"),
            ("tiny", 3, "high"),
        ]
    )


def test_most_frequent_id_spelling_is_canonical(spark):
    ids = ["007", "7", "7", "AB", "ab ", "70", "É", "é"]
    spellings_df = id_spellings(
        spark.createDataFrame([(device_id,) for device_id in ids], ["device_id"])
    )
    assert to_multiset(spellings_df) == to_multiset(
        [("007", 1, "7", 2), ("7", 2, "7", 2), ("AB", 1, "AB", 2), ("ab ", 1, "AB", 2)]
    )
