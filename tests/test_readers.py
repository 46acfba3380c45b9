"""File readers over small files, and the helper that compares result sets."""

from frames import diff
from pyspark.sql import functions as F

from panelkit.operators import keep_last
from panelkit.sources import scan_csv, scan_fixed_width, scan_lines, scan_manifest, scan_report_grid
from panelkit.sources.fixed_width import parse_agency_lines


def test_diff_counts_repeats_and_tolerates_float_noise():
    assert diff([("a", -776451.5599315)], [("a", -776451.5599325)]) == []
    assert diff([("a", 1), ("a", 1)], [("a", 1)]) == ["spark only: ('a', 1)"]
    assert diff([("a", 1.0)], [("a", 1.1), ("b", None)]) != []


def test_numeric_columns_with_missing_tokens_stay_numeric(spark, tmp_path):
    (tmp_path / "a.csv").write_text("state,n,rate,none\nOhio,NA,1.5,\nNA,3,N/A,\n")
    df = scan_csv(spark, str(tmp_path / "a.csv"))
    assert dict(df.dtypes) == {"state": "string", "n": "bigint", "rate": "double", "none": "string"}
    assert sorted(map(tuple, df.collect()), key=str) == [("Ohio", None, 1.5, None), (None, 3, None, None)]


def test_line_numbers_count_blank_lines_across_splits(spark, tmp_path):
    lines = [f"{i:05d} é" if i % 4 else "" for i in range(1, 2000)]
    (tmp_path / "a.txt").write_bytes("\n".join(lines).encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = scan_lines(spark, str(tmp_path / "a.txt"))
        assert rows.rdd.getNumPartitions() > 1
        assert sorted((r.line_no, r.text) for r in rows.collect()) == list(enumerate(lines, 1))
        fields = scan_fixed_width(spark, str(tmp_path / "a.txt"), {"n": (1, 5)}).filter("line_no = 1999").first()
        assert fields.n == "01999"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_manifest_tells_equal_file_names_apart(spark, tmp_path):
    for year in (2015, 2016):
        (tmp_path / f"{year} a+b").mkdir()
        (tmp_path / f"{year} a+b" / "data.csv").write_text(f"v\n{year}\n{year}\n")
    manifest = spark.createDataFrame([(str(tmp_path / f"{y} a+b" / "data.csv"), y) for y in (2015, 2016)], "path string, year int")
    rows = scan_manifest(spark, manifest, lambda paths: spark.read.option("header", True).csv(paths)
                         .select("v", F.col("_metadata.file_path").alias("file_path")))
    assert sorted((r.v, r.year) for r in rows.collect()) == [("2015", 2015)] * 2 + [("2016", 2016)] * 2


def test_report_cells(spark, tmp_path):
    (tmp_path / "r.csv").write_text('"OHIO, 3",,"say ""x"""\n\n,a\n')
    rows = {r.row_no: r.cells for r in scan_report_grid(spark, str(tmp_path / "r.csv")).collect()}
    assert rows == {1: ["OHIO, 3", "", 'say "x"'], 2: [""], 3: ["", "a"]}


def test_long_agency_names_are_kept_whole(spark):
    line = bytearray(b"1" + b" " * 435 + b"N" * 1_200_000)
    row = parse_agency_lines(spark.createDataFrame([(line,)], "line binary")).first()
    assert len(row.agency_name) == 1_200_000


def test_last_record_is_taken_whole(spark):
    rows = spark.createDataFrame([("a", 1, i, i) for i in range(50)], "k string, o int, x int, y int").repartition(5)
    last = keep_last(rows, ["k"], "o", ["x", "y"]).first()
    assert last.x == last.y
