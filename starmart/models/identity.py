"""Entity resolution for district codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.dimensions import distinct_places
from starmart.operators.keyed import join_lookup
from starmart.runtime import materialize
from starmart.star import DISTRICT


def identity_groups(feed: DataFrame) -> DataFrame:
    """Group district codes transitively linked by code and name changes, using the smallest code as the group ID.

    Two codes are linked if they have reported under the same name in the same province. Each gets an edge
    only to the smallest code with that name, so a name shared by n codes produces n edges, not n^2.
    """
    districts = materialize(
        distinct_places(feed.filter("kode_kab IS NOT NULL"), [DISTRICT])
    )
    name_key = ["kode_prov", "nama_kab"]
    named_districts = districts.filter("kode_prov IS NOT NULL AND nama_kab != ''")
    min_codes = named_districts.groupBy(*name_key).agg(
        F.min("kode_kab").alias("hub"), F.count("*").alias("codes")
    )
    components = connected_components(
        join_lookup(named_districts, min_codes.filter("codes > 1"), name_key).select(
            "kode_kab", "hub"
        )
    )

    codes = districts.select(F.col("kode_kab").alias("node")).distinct()
    assignments = codes.join(components, "node", "left").selectExpr(
        "node AS district_id", "coalesce(root, node) AS group_id"
    )
    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    result = join_lookup(assignments, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
    return result.select("district_id", "group_id", "group_size")
