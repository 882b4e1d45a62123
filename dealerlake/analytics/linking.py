"""Entity resolution for dealers and customers across name variants, renames and shared accounts.

Both graphs use match keys (tax IDs, names, account codes) as nodes rather than records. A key
shared by millions of records is a single node, so no record pairs are generated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    translate,
    when,
)

from dealerlake.columns import DEALER, PHONE
from dealerlake.functions.text import is_valid_phone, label
from dealerlake.operators.components import with_component
from dealerlake.operators.groups import with_group_totals
from dealerlake.storage.scratch import materialize

TAX_ID_DIGITS = 11


def _build_node_id(node_type: str, value: Column | str) -> Column:
    """Prefix a value with its node type to avoid ID collisions. Null input returns null."""
    return concat(lit(f"{node_type}:"), value)


def _with_component_totals(
    records: DataFrame, nodes_to_count: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``first`` (minimum ID), ``size``, ``total_weight`` and ``counted`` per component.

    Each record has an ``id``, a ``weight`` and a ``node`` that determines its connected component.
    ``counted`` is the number of distinct ``nodes_to_count`` in the component. These nodes are
    unioned with the records as marker rows, so that every aggregate is a sum or a minimum and
    skewed components can be salted.
    """
    marker_rows = nodes_to_count.toDF("node").dropna().distinct()
    combined = records.unionByName(marker_rows, allowMissingColumns=True)
    is_record = col("id").isNotNull()
    return with_group_totals(
        with_component(combined, "node", edges),
        ["component"],
        spread_by=coalesce("id", "node"),
        first=(F.min, "id"),
        size=(F.sum, is_record.cast("int")),
        total_weight=(F.sum, "weight"),
        counted=(F.sum, (~is_record).cast("int")),
    ).where(is_record)


def resolve_dealers(dealer_dim: DataFrame) -> DataFrame:
    """Group dealer dimension members that are transitively linked by tax ID or name.

    Name matching ignores case, spaces and dots. Only well-formed tax IDs are matched.
    """
    tax_id_node = _build_node_id(
        "tax", when(length(DEALER) == TAX_ID_DIGITS, col(DEALER))
    )
    name_node = _build_node_id("name", label(translate("entidad", " .", "")))
    node_id = coalesce(tax_id_node, name_node, _build_node_id("member", "sk_entidad"))

    member_cols = ("sk_entidad", DEALER, "entidad")
    members = materialize(dealer_dim.select(*member_cols).distinct(), "members")
    records = members.withColumns(
        {"id": col("sk_entidad"), "weight": lit(1), "node": node_id}
    )
    edges = members.select(tax_id_node, name_node)
    return _with_component_totals(records, members.select(tax_id_node), edges).select(
        *member_cols,
        col("first").alias("dealer_key"),
        col("size").alias("members"),
        col("counted").alias("tax_ids"),
    )


def link_customers(curated: DataFrame) -> DataFrame:
    """Group phones that are transitively linked by account code, and compute group sizes.

    Each phone maps to the node of its minimum account code, with edges to its other accounts. A
    phone has at most one request per day and period, which bounds its number of accounts.
    """
    min_account = F.min("account").over(Window.partitionBy("id"))
    phones = materialize(
        curated.where(is_valid_phone(PHONE))
        .select(
            col(PHONE).alias("id"),
            _build_node_id("account", label("cliente")).alias("account"),
        )
        .withColumn("node", coalesce(min_account, _build_node_id("line", "id")))
        .groupBy("id", "node")
        .agg(count("*").alias("weight"), collect_set("account").alias("accounts")),
        "lines",
    )
    edges = phones.select("node", explode("accounts").alias("account"))
    return _with_component_totals(
        phones.drop("accounts"), edges.select("account"), edges
    ).select(
        col("id").alias(PHONE),
        col("first").alias("group_phone"),
        col("size").alias("phones"),
        col("counted").alias("accounts"),
        col("total_weight").alias("events"),
    )
