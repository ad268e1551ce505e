"""Tests for reading and writing CSV deliveries. The malformed files are synthetic test data."""

from datetime import date
from itertools import product
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from sessionweave.schema import LOG_COLUMNS, RAW_LOG_SCHEMA
from sessionweave.sources.csv_lines import read_lines
from sessionweave.sources.landing import LandingArea
from sessionweave.sources.raw_csv import UnreadableFilesError, read_raw_files
from tests.support.compare import to_multiset
from tests.support.model import DAY_MS
from tests.support.tables import EDGE_CASE_STRINGS, PREVIOUS_NOON_MS, RUN_DATE

HEADER = "device_id,timestamp,event,product\n"
NULL_ROW = (None, None, None, None)


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes files and reads them back as raw logs."""

    def write_and_read(file_contents, **options):
        for name, text in file_contents.items():
            (tmp_path / name).write_bytes(text.encode())
        return read_raw_files(
            spark, [str(tmp_path / name) for name in file_contents] * 2, **options
        )

    return write_and_read


def test_maps_columns_by_header_per_file(read):
    df = read(
        {
            "usual.csv": HEADER + "007,1,a,p\n",
            "turned.csv": "product,event,timestamp,device_id\r\nq,b,2,008\r\n",
            "wide.csv": '\ufeff"Timestamp",build,EVENT,build,device_id,product\n3,x,c,y,009,r',
            "empty.csv": "",
            "header_only.csv": HEADER,
        }
    )
    assert to_multiset(df.select(LOG_COLUMNS)) == to_multiset(
        [("007", 1, "a", "p"), ("008", 2, "b", "q"), ("009", 3, "c", "r")]
    )


def test_unparseable_values_and_unresolved_columns_are_null(read):
    df = read(
        {
            "rows.csv": HEADER + "d,1.5,a,p\nd,1,a\nd,1,a,p,extra\n,2,a,p\n",
            "columns.csv": "device_id,timestamp,event,event\nd,3,a,b\n",
        },
        refuse_unreadable=False,
    )
    expected = [
        ("d", None, "a", "p"),
        NULL_ROW,
        NULL_ROW,
        (None, 2, "a", "p"),
        ("d", 3, None, None),
    ]
    assert to_multiset(df.select(LOG_COLUMNS)) == to_multiset(expected)
    assert df.filter(F.col("device_id").isNull()).count() == 3


@pytest.mark.parametrize("n_broken", [1, 2])
def test_unclosed_quote_invalidates_only_its_own_line(read, n_broken):
    df = read({"x.csv": HEADER + 'd,1,a,p\n"d,2,a,p\nd,3,a,p\nd,4,a,p\n' * n_broken})
    assert to_multiset(df.select("timestamp")) == to_multiset(
        [(1,), (None,), (3,), (4,)] * n_broken
    )


def test_repeated_header_is_kept_as_invalid_row(read):
    df = read({"x.csv": f"{HEADER}d,1,a,p\n{HEADER} \n\n"})
    assert to_multiset(df.select(LOG_COLUMNS)) == to_multiset(
        [("d", 1, "a", "p"), ("device_id", None, "event", "product"), NULL_ROW]
    )


def test_strict_lines_disallows_multiline_values_empty_strings_and_leading_blank_lines(
    read,
):
    df = read({"x.csv": HEADER + '"two\nlines",1,a,p\n"",2,a,p\n'}, strict_lines=True)
    assert to_multiset(df.select(LOG_COLUMNS)) == to_multiset(
        [NULL_ROW, NULL_ROW, (None, 2, "a", "p")]
    )
    with pytest.raises(UnreadableFilesError, match="lacks device_id"):
        read({"y.csv": f"\n{HEADER}d,1,a,p\n"}, strict_lines=True)


def test_file_names_are_treated_as_literal_paths(read, tmp_path):
    names = [
        "a[1].csv",
        "a1.csv",
        "b {x,y}+%41 ü*.csv",
        "_hidden %41.csv",
        ".hidden.csv",
    ]
    rows = read({name: HEADER + '"d\n",1,a,p\n' for name in names}).collect()
    assert to_multiset(
        (unquote(row.file_path), row.device_id) for row in rows
    ) == to_multiset((f"file:{tmp_path}/{name}", "d\n") for name in names)


def test_large_file_is_split_even_with_multiline_values(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1024,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1024})
    for name, device in {"one": '"one, line"', "three": '"three\n\nlines"'}.items():
        path = tmp_path / f"{name}.csv"
        path.write_text(HEADER + "".join(f"{device},{i},a,p\n" for i in range(500)))
        df = read_raw_files(spark, [str(path)])
        assert to_multiset(df.select("device_id", "timestamp")) == to_multiset(
            (device.strip('"'), i) for i in range(500)
        )
        assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_edge_case_values_round_trip(spark, tmp_path):
    values = [
        *EDGE_CASE_STRINGS,
        "#first",
        "\x00",
        "\x00null\x00",
        '"\n"',
        "x\nd,1,a,p\ny",
        "device_id",
        None,
    ]
    rows = [(value, PREVIOUS_NOON_MS, value, value) for value in values]
    landing = LandingArea(spark, str(tmp_path))
    landing.deliver(spark.createDataFrame(rows, RAW_LOG_SCHEMA))
    result_df = landing.read(landing.files(), refuse_unreadable=False)
    assert to_multiset(result_df.drop("file_path")) == to_multiset(
        (*row, RUN_DATE) for row in rows
    )


@pytest.mark.parametrize(
    "letters", ['",\\ a\x00#', '",\\ a\r\n\x00'], ids=["one line each", "line breaks"]
)
def test_special_character_combinations_round_trip(spark, tmp_path, letters):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(letters, repeat=length)
    ]
    rows = [(value, i % 20 * DAY_MS, value, value) for i, value in enumerate(values)]
    landing = LandingArea(spark, str(tmp_path))
    landing.deliver(spark.createDataFrame(rows, RAW_LOG_SCHEMA))
    assert to_multiset(
        landing.read(landing.files()).select(LOG_COLUMNS)
    ) == to_multiset(rows)


def test_deliver_does_not_overwrite_existing_files(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path))
    for _ in range(2):
        landing.deliver(spark.createDataFrame([("d", -1, "a", "p")], RAW_LOG_SCHEMA))
    assert landing.days() == [date(1970, 1, 1)]
    files = tmp_path.glob("year=1970/month=01/day=01/*.csv")
    assert [file.read_text() for file in files] == [HEADER + "d,-1,a,p\n"] * 2


def test_lines_are_numbered_across_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 256, "spark.sql.files.openCostInBytes": 0}
    )
    lines = ["x" * (i % 7) for i in range(400)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    lines_df = read_lines(spark, [f"{tmp_path}/*.csv"])
    assert to_multiset(lines_df.select("line_no", "line")) == to_multiset(
        [*enumerate(lines, 1)] * 2
    )
