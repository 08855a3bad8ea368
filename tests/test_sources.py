import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ceteris.plans.insurance.maintenance import policy_format_conversion
from ceteris.sources.formats import convert, read_csv, write_csv
from ceteris.sources.html import Selector, extract_html_nodes
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.snapshots import SnapshotTable, UpsertTable
from ceteris.sources.tables import DatabaseSource
from tests.support.tables import assert_rows, physical_plan, to_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    'b,"c"',
    "d\te",
    "f\r\ng",
    "\\N",
    "\\n",
    "\\",
    '""',
    "#h",
    "ø😀",
    "null",
]


@pytest.mark.parametrize("file_format", ["csv", "tsv", "json", "orc", "parquet"])
def test_format_conversion_is_lossless(table, tmp_path, file_format):
    other_values = (
        0.1 + 0.2,
        2**62,
        date(2020, 2, 29),
        datetime(2020, 1, 1, 1, 2, 3, 456789),
        True,
    )
    rows = [(text, *other_values) for text in EDGE_CASE_TEXTS] + [(None,) * 6] * 2
    original_df = table(
        "s string, x double, n bigint, d date, t timestamp_ntz, b boolean", rows
    )
    converted_df = convert(original_df, f"{tmp_path}/copy", file_format)
    assert converted_df.schema == original_df.schema
    assert to_sorted_rows(converted_df) == to_sorted_rows(original_df)


def test_policy_conversion_gzips_text_formats(spark, table, tmp_path):
    policies_df = table(
        "county string, tiv_2012 double", [(text, 1.5) for text in EDGE_CASE_TEXTS]
    )
    policies_df.write.parquet(f"{tmp_path}/policies.parquet")
    totals_df = policy_format_conversion(spark, str(tmp_path), f"{tmp_path}/out").drop(
        "file_format"
    )
    assert_rows(
        totals_df, [(text, 1, int(text is None), 1.5) for text in EDGE_CASE_TEXTS] * 5
    )
    for file_format in ("csv", "tsv", "json"):
        assert {
            file.suffix
            for file in tmp_path.glob(f"out/policies_copy.{file_format}/part-*")
        } == {".gz"}


def test_exported_csv_has_standard_quoting(spark, table, tmp_path):
    texts = ["back\\slash", 'say "hi", twice', "two\nlines"]
    write_csv(table("s string", texts).coalesce(1), f"{tmp_path}/plain")
    with next(tmp_path.glob("plain/*.csv")).open(newline="") as csv_file:
        assert [record["s"] for record in csv.DictReader(csv_file)] == texts
    assert to_sorted_rows(
        read_csv(spark, f"{tmp_path}/plain", "s string", multiline=True)
    ) == [(text,) for text in texts]


def test_read_csv_selects_columns_by_name_or_infers_schema(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text('"",name,pay,age\n1,"Doe, J ""X""",1e+06,NA\n2,?,oops,30\n')
    explicit_schema_df = read_csv(
        spark, str(path), "age int, pay double, name string", missing=["NA", "?"]
    )
    assert_rows(explicit_schema_df, [(None, 1e6, 'Doe, J "X"'), (30, None, None)])
    assert dict(read_csv(spark, str(path)).dtypes)["age"] == "int"
    with pytest.raises(ValueError, match="lacks the columns height"):
        read_csv(spark, str(path), "height double")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_jdbc_reads_are_partitioned_and_push_down_filters(spark, table):
    # Derby runs embedded in this JVM and does not open a port.
    url = "jdbc:derby:memory:sources;create=true"
    rows = [(i, "ab"[i % 2], i / 2) for i in range(20)] + [(None, "a", 9.0)]
    prices_df = table("id bigint, code string, price double", rows)
    prices_df.write.jdbc(
        url, "prices", properties={"createTableColumnTypes": "code VARCHAR(5)"}
    )
    source = DatabaseSource(
        spark, url, names={"quotes": "prices"}, split_by={"quotes": "id"}, connections=3
    )
    filtered_df = (
        source.table("quotes").filter("code = 'a' AND price >= 8").select("id")
    )
    assert to_sorted_rows(filtered_df) == [(16,), (18,), (None,)]
    assert filtered_df.rdd.getNumPartitions() == 3
    assert "*EqualTo(code,a)" in physical_plan(
        filtered_df
    ) and "ReadSchema: struct<id:bigint>" in physical_plan(filtered_df)


def test_extract_html_nodes_infers_end_tags_and_skips_scripts(table):
    html = "<ul><li>one<br><li><a href='/2'>two</a><script>'<li>no'</script></ul><p>a<p>b<div>c</div></span>"
    pages_df = table("html string", [html, None, "<li><b>cut <a hr"])
    extracted_df = pages_df.select(
        extract_html_nodes("html", Selector("li")),
        extract_html_nodes("html", Selector("p")),
        extract_html_nodes("html", Selector("a"), "href"),
    )
    assert [tuple(row) for row in extracted_df.collect()][:2] == [
        (["one", "two"], ["a", "b"], ["/2"]),
        ([], [], []),
    ]


def test_save_overwrites_only_the_named_dataset(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.save("first", spark.range(5))
    output.save("second", spark.range(2))
    output.save("first", spark.range(0))
    reopened = OutputFolder(spark, str(tmp_path))
    assert (reopened.table("first").count(), reopened.table("second").count()) == (0, 2)


def test_failed_replace_leaves_snapshot_readable(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    assert not snapshot_table.exists()
    snapshot_table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost executor"):
        snapshot_table.replace(
            snapshot_table.read().selectExpr(
                "if(id < 2, id, raise_error('lost executor')) AS id"
            )
        )
    assert to_sorted_rows(snapshot_table.read()) == [(0,), (1,), (2,)]
    snapshot_table.replace(snapshot_table.read().filter("id > 0"))
    assert to_sorted_rows(snapshot_table.read()) == [(1,), (2,)]
    assert len(snapshot_table.superseded()) == 1


def test_upsert_keeps_latest_version_per_key_and_ignores_uncommitted_writes(
    spark, table, tmp_path
):
    schema = "id int, version int, note string"
    target_table = UpsertTable(spark, str(tmp_path), schema, ["id"], ["version"])
    assert target_table.read().count() == 0
    target_table.upsert(
        table(schema, [(1, 1, "a"), (2, 5, "b"), (11, 1, "c"), (None, 1, "d")])
    )
    changes_df = table(schema, [(1, 2, None), (2, 4, "stale"), (3, 1, "new")])
    target_table.upsert(changes_df.withColumn("version", lit(9)))
    next(tmp_path.glob("v000000002/*/_SUCCESS")).unlink()
    for batch_df in (changes_df, changes_df.limit(0), changes_df):
        target_table.upsert(batch_df)
    assert to_sorted_rows(target_table.read()) == [
        (1, 2, None),
        (2, 5, "b"),
        (3, 1, "new"),
        (11, 1, "c"),
        (None, 1, "d"),
    ]


def test_upsert_writes_deltas_and_compacts_periodically(spark, tmp_path):
    target_table = UpsertTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], ["version"], fan_in=3
    )
    for version in range(10):
        target_table.upsert(
            spark.range(9 * version, 9 * version + 10).withColumn(
                "version", lit(version)
            )
        )
    row_counts = [
        pq.read_table(folder).num_rows for folder in sorted(tmp_path.glob("v*/*"))
    ]
    assert row_counts == [10, 10, 28, 10, 10, 28, 10, 10, 82, 10]
    assert to_sorted_rows(target_table.read()) == [
        (key, min(key // 9, 9)) for key in range(91)
    ]
    assert len(target_table.superseded()) == 8


def test_overwrite_archives_previous_dataset_and_survives_failed_write(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    original_df = output.export("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        output.save(
            "numbers",
            spark.range(2).selectExpr("if(id = 0, id, raise_error('stopped')) AS id"),
        )
    assert to_sorted_rows(original_df) == [(0,), (1,)]
    assert to_sorted_rows(
        output.export("numbers", original_df.selectExpr("id + 10 AS id"))
    ) == [(10,), (11,)]
    assert to_sorted_rows(read_csv(spark, output.path("numbers.csv"))) == [(10,), (11,)]
    archived_paths = {path.name: str(path) for path in tmp_path.glob("_replaced/*/*")}
    assert to_sorted_rows(spark.read.parquet(archived_paths["numbers.parquet"])) == [
        (0,),
        (1,),
    ]
    assert to_sorted_rows(read_csv(spark, archived_paths["numbers.csv"])) == [
        (0,),
        (1,),
    ]
