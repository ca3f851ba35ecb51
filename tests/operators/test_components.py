from itertools import pairwise
from random import Random

from pyspark.sql.functions import collect_list, sort_array

from spokelake.operators.components import connected_components
from tests.builders import collect_rows, table


def test_long_chain_star_and_isolated_node_form_three_components(spark):
    chain = Random(5).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 560)),
        (900, 900),
        (501, 500),
    ]
    labels_df = connected_components(table(spark, "node long, neighbor long", edges))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_rows(components_df, "nodes") == [
        (sorted(chain),),
        (list(range(500, 560)),),
        ([900],),
    ]
