"""Text must come back from CSV as it was written."""

import pytest

from factorgrid.sources.csv_io import read_csv_typed, write_csv


def test_text_survives_csv(spark, tmp_path):
    # Awkward text made up for the test.
    texts = ["  padded  ", "", None, 'say "hi", twice', "two\nlines", "back\\slash", "tab\t", 'end\\"', " "]
    rows = spark.createDataFrame([(i, t, float("inf") if i else None) for i, t in enumerate(texts)],
                                 "i int, t string, d double")
    write_csv(rows, str(tmp_path / "t"))
    back = read_csv_typed(spark, str(tmp_path / "t"), rows.schema)
    assert sorted(map(tuple, back.collect())) == [tuple(r) for r in rows.collect()]


@pytest.mark.parametrize("text, split", [('say "hi", twice', True), ("two\nlines", False)])
def test_a_large_file_is_split_where_rows_are_lines(spark, tmp_path, text, split):
    rows = [(i, text if i == 700 else f"row {i}") for i in range(2000)]
    write_csv(spark.createDataFrame(rows, "i int, t string").coalesce(1), str(tmp_path / "t"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = read_csv_typed(spark, str(tmp_path / "t"), "i int, t string")
        assert (back.rdd.getNumPartitions() > 1) == split
        assert sorted(map(tuple, back.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_single_column_keeps_its_blank_text(spark, tmp_path):
    write_csv(spark.createDataFrame([("a",), (" ",), ("b",)], "t string"), str(tmp_path / "t"))
    assert sorted(r.t for r in read_csv_typed(spark, str(tmp_path / "t"), "t string").collect()) == [" ", "a", "b"]
