from datetime import date

import pytest
from pyspark.sql.functions import desc, expr

from ceteris.frames import collect_bounded
from ceteris.operators import edits, joins, relational, reshape
from ceteris.operators.splits import assign_split, fold_number
from ceteris.operators.user_functions import (
    UserFunction,
    expand_rows,
    map_values,
    reduce_group,
)
from tests.support.tables import assert_rows, physical_plan, to_sorted_rows


def test_deduplicate_by_key_ranks_null_lowest_and_keeps_whole_rows(table):
    df = table(
        "k string, at int, v string",
        [("a", 1, "x"), ("a", 2, None), ("a", None, "z"), (None, 1, "y")] * 2,
    )
    assert to_sorted_rows(relational.deduplicate_by_key(df, ["k"], ["at"])) == [
        ("a", 2, None),
        (None, 1, "y"),
    ]
    assert to_sorted_rows(
        relational.deduplicate_by_key(df, ["k"], ["at"], "first")
    ) == [("a", None, "z"), (None, 1, "y")]


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(100).withColumn("g", expr("id % 2"))
    top_df = relational.top_k(df, [desc("id")], 2, ["g"])
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert to_sorted_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert to_sorted_rows(relational.top_k(df, ["id"], 1)) == [(0, 0, 1)]


def test_union_drop_cast_filter_and_query_views(spark, table):
    df_a = table("`x.y` string, tmp_1 int", [("1", 5), ("one", None)])
    df_b = table("z int", [9])
    union_df = relational.union_by_name({"a": df_a.drop("x.y"), "b": df_b})
    assert to_sorted_rows(union_df) == [
        ("a", 5, None),
        ("a", None, None),
        ("b", None, 9),
    ]
    cleaned_df = relational.try_cast_columns(
        relational.drop_columns_by_prefix(df_a, "tmp"), ["x.y"], "int"
    )
    assert cleaned_df.columns == ["x.y"] and to_sorted_rows(cleaned_df) == [
        (1,),
        (None,),
    ]
    assert df_a.filter(relational.outside_range("tmp_1", 5, 6)).count() == 1
    assert (
        df_a.filter(relational.outside_range("tmp_1", 5, 6, keep_null=False)).count()
        == 0
    )
    query = "SELECT z FROM nines UNION SELECT z FROM nines WHERE z > :least -- once"
    assert to_sorted_rows(
        relational.query_views(spark, query, {"nines": df_b}, {"least": 1})
    ) == [(9,)]


def test_interval_join_includes_bounds_open_ends_and_overlaps(table):
    days = [date(2020, 1, day) for day in range(1, 6)]
    df = table(
        "k int, day date", [(1, day) for day in days] + [(2, days[0]), (None, days[0])]
    )
    intervals_df = table(
        "k int, s date, e date, name string",
        [(1, days[1], days[2], "a"), (1, days[2], None, "b")],
    )
    matched_df = joins.join_valid_at(df, intervals_df, "k", "day", "s", "e")
    assert to_sorted_rows(matched_df.selectExpr("day(day)", "name")) == [
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (5, "b"),
    ]
    assert (
        joins.join_valid_at(df, intervals_df, "k", "day", "s", "e", "left").count() == 8
    )


def test_join_adds_suffixes_to_duplicate_column_names(table):
    joined_df = joins.join_with_suffixes(
        table("k int, v int", [(1, 2), (3, 4)]), table("k int, v int", [(1, 5)]), ["k"]
    )
    assert joined_df.columns == ["k", "v_x", "v_y"] and to_sorted_rows(joined_df) == [
        (1, 2, 5),
        (3, 4, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_broadcast_lookup(spark, how):
    df = spark.range(900, numPartitions=9).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS k"
    )
    lookup_df = spark.range(30).selectExpr("nullif(id, 0) AS k", "string(id) AS name")
    broadcast_df, salted_df = (
        joins.lookup(df, lookup_df, ["k"], how, broadcast_bytes)
        for broadcast_bytes in (10_000, 0)
    )
    assert "_salt" in physical_plan(salted_df) and "_salt" not in physical_plan(
        broadcast_df
    )
    assert_rows(salted_df, broadcast_df)
    assert (
        broadcast_df.count()
        == df.join(lookup_df, df.k.eqNullSafe(lookup_df.k), how).count()
    )


@pytest.mark.parametrize("tile_rows", [1000, 4])
def test_tiled_cross_join_returns_all_pairs_and_stays_distributed(spark, tile_rows):
    grid_df = joins.tiled_cross_join(
        spark.range(9), spark.range(30).toDF("b"), tile_rows
    )
    assert to_sorted_rows(grid_df) == [(a, b) for a in range(9) for b in range(30)]
    assert not any(
        node in physical_plan(grid_df)
        for node in ("Broadcast", "Cartesian", "LocalTableScan")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3


def test_edits_follow_sql_null_semantics(table):
    df = table("a int, b int", [(1, 2), (None, 3), (5, 4)])
    assert to_sorted_rows(edits.delete_where(df, "a < 2")) == [(5, 4), (None, 3)]
    assert edits.delete_where(df).count() == 0
    assert to_sorted_rows(edits.update_where(df, "a < b", {"a": "b", "b": "a"})) == [
        (2, 1),
        (5, 4),
        (None, 3),
    ]
    assert (7, 0) in to_sorted_rows(
        edits.insert_rows(df, table("a int", [7]), {"a": "9", "b": "0"})
    )
    with pytest.raises(ValueError, match="no column c"):
        edits.insert_rows(df, table("c int", [7]))


def test_nulls_do_not_violate_constraints(table):
    df = table("id int, age int", [(1, 5), (1, 200), (None, None), (None, 7)])
    flagged_df = edits.flag_violations(df, {"plausible": "age < 100"}, {"key": ["id"]})
    counts_df = edits.count_violations(flagged_df, ["plausible", "key"])
    assert to_sorted_rows(counts_df) == [
        ("any", 2, 4),
        ("key", 2, 4),
        ("plausible", 1, 4),
    ]


def test_pivot_rejects_duplicate_entries(table):
    long_df = table(
        "k string, year int, v double",
        [("a", 1, 1.0), ("a", 2, 2.0), ("b", 2, 3.0), ("c", 9, 4.0)],
    )
    levels = {1: "y1", 2: "y2"}
    assert to_sorted_rows(reshape.pivot_wide(long_df, ["k"], "year", "v", levels)) == [
        ("a", 1.0, 2.0),
        ("b", None, 3.0),
    ]
    with pytest.raises(Exception, match="two values for one cell"):
        reshape.pivot_wide(long_df.union(long_df), ["k"], "year", "v", levels).collect()


def test_frequencies_round_half_up(table):
    df = table("k string", ["a"] + [None] * 31)
    assert to_sorted_rows(reshape.frequencies(df, "k")) == [
        ("a", 1, 0.0313),
        (None, 31, 0.9688),
    ]


def test_splits_keep_groups_together_regardless_of_partitioning(spark):
    input_df = spark.range(30_000).selectExpr("id DIV 3 AS unit")
    fractions = {"train": 0.6, "validation": 0.2, "test": 0.2}

    def get_assignments(df, seed):
        return (
            assign_split(df, ["unit"], fractions, seed)
            .withColumn("fold", fold_number(["unit"], 5, seed))
            .distinct()
        )

    assignments_df = get_assignments(input_df, 1)
    assert assignments_df.count() == 10_000
    assert (
        to_sorted_rows(assignments_df)
        == to_sorted_rows(get_assignments(input_df.repartition(7), 1))
        != to_sorted_rows(get_assignments(input_df, 2))
    )
    for name, _, count in (
        assignments_df.groupBy("split_name", "fold").count().collect()
    ):
        assert abs(count - 2000 * fractions[name]) < 5 * (2000 * fractions[name]) ** 0.5
    assert (
        abs(assign_split(input_df, ["unit"], {"sample": 0.1}, 1).count() - 3000) < 450
    )
    with pytest.raises(ValueError):
        assign_split(input_df, ["unit"], {"a": 0.7, "b": 0.7}, 1)


def test_user_functions_expand_reduce_and_map(table):
    expanded_df = expand_rows(
        table("n int", [0, 2, 3]),
        UserFunction(lambda row: range(row["n"]), "bigint"),
        "i",
    )
    half_of_last = UserFunction(lambda values: values.iloc[-1] / 2, "double")
    reduced_df = (
        expanded_df.repartition(3)
        .groupBy("n")
        .agg(reduce_group(half_of_last, "i", order_by="i").alias("m"))
    )
    labelled_df = reduced_df.withColumn(
        "s", map_values(UserFunction(lambda m: f"{m:.2f}", "string"), "m")
    )
    assert to_sorted_rows(labelled_df) == [(2, 0.5, "0.50"), (3, 1.0, "1.00")]
