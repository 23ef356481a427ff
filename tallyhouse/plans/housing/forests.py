"""Derive shallow random forests by truncating a deeper one instead of retraining."""

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from tallyhouse.sources.scratch import create_scratch_folder

_NO_CHILDREN = {"leftChild": -1, "rightChild": -1}


def truncate_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, depth: int
) -> RandomForestRegressionModel:
    """Return a copy of the forest with every tree truncated at `depth`.

    Trees are trained level by level and each node stores its mean price, so a tree's upper levels equal the
    shallower tree. Fitted models are immutable, so the nodes are edited in a saved copy. No training data is read.
    """
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    forest.save(path)
    node_table = spark.read.parquet(f"{path}/data").toArrow()
    records = node_table.to_pylist()
    nodes = {
        (record["treeID"], record["nodeData"]["id"]): record["nodeData"]
        for record in records
    }
    level = [(tree_id, node_id) for tree_id, node_id in nodes if node_id == 0]
    for _ in range(depth):
        children = [
            (tree_id, nodes[tree_id, node_id][side])
            for tree_id, node_id in level
            for side in _NO_CHILDREN
        ]
        level = [child for child in children if child in nodes]
    for leaf in level:
        nodes[leaf].update(_NO_CHILDREN)
    truncated_df = spark.createDataFrame(
        pa.Table.from_pylist(records, node_table.schema)
    )
    truncated_df.coalesce(1).write.parquet(f"{path}/data", mode="overwrite")
    return RandomForestRegressionModel.load(path)
