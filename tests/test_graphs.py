from pyspark.sql.functions import col, collect_list, lit, sort_array

from logsluice.operators.graphs import connected_components, resolve_trees
from logsluice.sources.tables import create_literal_table
from tests.support.checks import assert_rows_equal, collect_sorted_tuples


def test_resolve_trees_handles_deep_chain(spark):
    depth = 300
    nodes_df = spark.range(depth).select(
        col("id").alias("node"), (col("id") - 1).alias("parent"), lit(1).alias("size")
    )
    expected = [
        {
            "node": node,
            "orphaned": node == 0,
            "root": 0,
            "depth": node,
            "size": depth - node,
        }
        for node in range(depth)
    ]
    assert_rows_equal(resolve_trees(nodes_df, ["size"]), expected)


def test_connected_components_of_chain_star_and_cycle(spark, small_blocks):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 399) for n in range(300, 399)]
    cycle = [(500 + n, 500 + (n + 1) % 40) for n in range(40)]
    edges_df = create_literal_table(
        spark, chain + star + cycle + chain[:5], "a bigint, b bigint"
    )
    members_col = sort_array(collect_list("node")).alias("members")
    components_df = connected_components(edges_df).groupBy("component").agg(members_col)
    expected = [range(201), range(300, 400), range(500, 540)]
    assert collect_sorted_tuples(components_df, "members") == [
        (tuple(nodes),) for nodes in expected
    ]
