from pyspark.sql import functions as F

from tremorgrid.llm.linking import find_linked_components


def test_oversized_bucket_is_linked_in_small_cells_at_linear_cost(spark):
    cluster_size = 20_000
    num_singletons = 10
    cell_sizes = []

    def link_cluster(cells_df):
        cell_sizes.extend(
            row["count"] for row in cells_df.groupBy("cell").count().collect()
        )
        min_component_sql = "min(component) OVER (PARTITION BY bucket, cell) AS one"
        edges_df = cells_df.where(f"node < {cluster_size}").selectExpr(
            min_component_sql, "component AS other"
        )
        return edges_df.where("one != other")

    members_df = spark.range(cluster_size + num_singletons).selectExpr(
        "0 AS bucket", "id AS node", "0.01D load"
    )
    components_df = find_linked_components(members_df, link_cluster)

    assert (
        components_df.select(F.count_distinct("component")).first()[0]
        == 1 + num_singletons
    )
    assert max(cell_sizes) < 600 and sum(cell_sizes) < 3.1 * cluster_size
