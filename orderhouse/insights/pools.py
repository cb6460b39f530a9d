"""Supplier pools: connected components of suppliers that offer the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import sum_or_zero
from orderhouse.operators.components import connected_components
from orderhouse.operators.joins import join_salted, equi_join_condition
from orderhouse.plans.selections import join_partsupp_to_suppliers
from orderhouse.schema import PARTSUPP
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse


def find_supplier_pools(wh: Warehouse) -> DataFrame:
    """Return each supplier's pool ID (the minimum supplier key), pool size and product count.

    A product's suppliers are linked to the one with the minimum key, its hub, rather than pairwise.
    This bounds the edge count by the number of partsupp rows. Each product is counted at its hub.
    """
    partsupp = join_partsupp_to_suppliers(wh, wh.partsupp, wh.supplier, "left_semi")
    min_suppliers = partsupp.groupBy("ps_partkey").agg(F.min("ps_suppkey"))
    hubs = stage(min_suppliers.toDF("product", "a"), "anchors")
    with_hubs = join_salted(
        partsupp, hubs, "ps_partkey", "product", source=wh.hot_keys(PARTSUPP)
    )
    edges = with_hubs.select("a", F.col("ps_suppkey").alias("b"))
    product_counts = hubs.groupBy("a").agg(F.count("*").alias("products"))
    members = stage(
        wh.supplier.join(
            connected_components(edges), equi_join_condition(s_suppkey="node"), "left"
        )
        .join(product_counts, equi_join_condition(s_suppkey="a"), "left")
        .select(
            "s_suppkey",
            F.coalesce("component", "s_suppkey").alias("component"),
            "products",
        ),
        "members",
    )
    pools = members.groupBy(F.col("component").alias("pool_id")).agg(
        F.count("*").alias("pool_size"),
        sum_or_zero("products").alias("pool_products"),
    )
    return join_salted(members, pools, "component", "pool_id").drop(
        "component", "products"
    )
