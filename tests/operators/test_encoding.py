from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from tallyhouse.operators.encoding import category_slots, index_categories, one_hot
from tallyhouse.sources.tables import create_local_df


def create_category_df(spark, values, weights=None):
    records = [
        {"part": 1, "kind": value, "weight": weight}
        for value, weight in zip(values, weights or [1] * 99)
    ]
    return create_local_df(spark, records, "part int, kind string, weight int")


def encode(training_df, df):
    slots = category_slots(
        index_categories(training_df, ["part"], ["kind"], "weight"), ["part"], ["kind"]
    )
    return dict(df.join(slots, "part").select("kind", one_hot("kind")).collect())


def test_one_hot_encoding_matches_mllib(spark):
    df = create_category_df(spark, "FFFTTDDabO")
    stages = [
        StringIndexer(inputCol="kind", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="block"),
    ]
    encoded_df = Pipeline(stages=stages).fit(df).transform(df)
    assert encode(df, df) == dict(
        encoded_df.select("kind", vector_to_array("block")).collect()
    )


def test_weights_act_as_row_counts_and_unseen_values_encode_as_zeros(spark):
    vectors = encode(
        create_category_df(spark, "DTF", [1, 2, 3]), create_category_df(spark, "FTDX")
    )
    assert vectors == {"F": [1, 0], "T": [0, 1], "D": [0, 0], "X": [0, 0]}


def test_single_category_encodes_as_empty_vector(spark):
    assert encode(create_category_df(spark, "FF"), create_category_df(spark, "F")) == {
        "F": []
    }
