"""Clustering of car specifications and classification of screenings with Spark ML."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.features import (
    labelled_feature_rejects,
    named_feature_rejects,
    parse_labelled_features,
    parse_named_features,
)
from cairn.sources.tables import read_table


def kmeans_clusters(cars: DataFrame, k: int = 4, max_iter: int = 100, seed: int = 0) -> DataFrame:
    """(name, cluster): k-means on the unscaled features, random initial centres, one run."""
    data = cars.select("name", array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, featuresCol="features").fit(data)
    return model.transform(data).select("name", F.col("prediction").cast("int").alias("cluster"))


def cluster_members(assignments: DataFrame) -> DataFrame:
    """(cluster, names): member names of each cluster in code-point order, repeats kept.

    The result row of a cluster holds all its members by definition; the sort runs
    per cluster on the executors.
    """
    return assignments.groupBy("cluster").agg(F.sort_array(F.collect_list("name")).alias("names"))


def random_forest_predict(samples: DataFrame, seed: int = 12345) -> DataFrame:
    """(sample_id, prediction): a 3-tree Gini forest (depth 5, 32 bins) trained on the train split."""
    data = samples.select(
        "sample_id", "split", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
    )
    forest = RandomForestClassifier(
        numTrees=3,
        featureSubsetStrategy="auto",
        impurity="gini",
        maxDepth=5,
        maxBins=32,
        seed=seed,
        featuresCol="features",
        labelCol="label",
    )
    model = forest.fit(data.where(F.col("split") == "train"))
    test = data.where(F.col("split") == "test").select("sample_id", "features")
    return model.transform(test).select("sample_id", F.col("prediction").cast("double"))


def _cars(spark, data_dir):
    return parse_named_features(read_table(spark, data_dir, "car_specs", ["line"]))


def _screenings(spark, data_dir):
    return parse_labelled_features(read_table(spark, data_dir, "screenings", ["sample_id", "split", "line"]))


def run_feature_parse(spark, data_dir, output=None):
    return _cars(spark, data_dir)


def run_screening_parse(spark, data_dir, output=None):
    return _screenings(spark, data_dir)


def run_feature_quarantine(spark, data_dir, output=None):
    """(line): car feature lines that are not a name and eleven numbers."""
    return named_feature_rejects(read_table(spark, data_dir, "car_specs", ["line"]))


def run_screening_quarantine(spark, data_dir, output=None):
    """(sample_id, split, line): screening rows that are not eight numbers and a 0/1 label."""
    return labelled_feature_rejects(read_table(spark, data_dir, "screenings", ["sample_id", "split", "line"]))


def run_kmeans_clusters(spark, data_dir, output=None):
    result = kmeans_clusters(_cars(spark, data_dir))
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result


def run_cluster_members(spark, data_dir, output=None):
    return cluster_members(kmeans_clusters(_cars(spark, data_dir)))


def run_random_forest_predict(spark, data_dir, output=None):
    result = random_forest_predict(_screenings(spark, data_dir))
    if output:
        result.write.mode("errorifexists").parquet(output)
    return result


_DECIMAL = "regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"

FEATURE_QUARANTINE_SQL = f"""
SELECT line FROM car_specs
WHERE NOT (len(string_split(line, ',')) = 12
           AND list_bool_and(list_transform(string_split(line, ',')[2:12], lambda x: {_DECIMAL})))
"""

SCREENING_QUARANTINE_SQL = f"""
SELECT sample_id, split, line FROM screenings
WHERE NOT (len(string_split(line, ',')) = 9
           AND list_bool_and(list_transform(string_split(line, ',')[1:8], lambda x: {_DECIMAL}))
           AND string_split(line, ',')[9] IN ('0', '1'))
"""
