"""Learning table roles from past model classifications.

Features come from the catalog alone (column counts by kind, keys, declared
links and name-suggested links), so every catalogued table can be labelled
without a model call. A random forest from Spark ML is fitted on the tables
the model has already classified.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from tablecairn.functions.naming import column_stem, is_measure_type, is_time_type
from tablecairn.operators import catalog as cat
from tablecairn.operators.analysis import CATEGORIES, extract_analysis
from tablecairn.operators.relationships import name_link_candidates

FEATURES = ["n_columns", "n_key_named", "n_time", "n_measure", "n_text", "n_pk", "n_fk_parents", "n_fk_edges",
            "n_referencing", "n_name_parents", "n_name_children", "name_plural", "name_type_suffix",
            "key_share", "measure_share"]


def table_features(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """One row of numeric features per (source_id, table_name) in the catalog."""
    cols = cat.distinct_columns(columns).select(
        "source_id", "table_name", "column_name", "data_type",
        column_stem("column_name", "table_name").isNotNull().alias("_key"))
    base = cols.groupBy("source_id", "table_name").agg(
        F.count("*").alias("n_columns"),
        F.count_if("_key").alias("n_key_named"),
        F.count_if(is_time_type("data_type")).alias("n_time"),
        F.count_if(is_measure_type("data_type")).alias("n_measure"),
        F.count_if(F.lower("data_type").rlike("char|text|string|clob")).alias("n_text"))
    pk = (cat.catalog_primary_keys(constraints).groupBy("source_id", "table_name")
          .agg(F.count("*").alias("n_pk")))
    fk = cat.catalog_foreign_keys(constraints)
    out = fk.groupBy("source_id", F.col("from_table").alias("table_name")).agg(
        F.count_distinct("to_table").alias("n_fk_parents"), F.count("*").alias("n_fk_edges"))
    into = fk.groupBy("source_id", F.col("to_table").alias("table_name")).agg(
        F.count("*").alias("n_referencing"))
    names = name_link_candidates(cat.distinct_columns(columns), constraints.dropDuplicates())
    name_out = names.groupBy("source_id", F.col("from_table").alias("table_name")).agg(
        F.count_distinct("to_table").alias("n_name_parents"))
    name_in = names.groupBy("source_id", F.col("to_table").alias("table_name")).agg(
        F.count("*").alias("n_name_children"))
    keys = ["source_id", "table_name"]
    t = base
    for frame in (pk, out, into, name_out, name_in):
        t = t.join(frame, keys, "left")
    lower = F.lower("table_name")
    t = (t.fillna(0).withColumn("name_plural", lower.endswith("s").cast("int"))
         .withColumn("name_type_suffix", lower.rlike("(_types?|_status(es)?|_kinds?|_codes?)$").cast("int"))
         .withColumn("key_share", F.col("n_key_named") / F.col("n_columns"))
         .withColumn("measure_share", F.col("n_measure") / F.col("n_columns")))
    return t.select(*keys, *[F.col(c).cast("double") for c in FEATURES])


def role_labels(replies: DataFrame, columns: DataFrame) -> DataFrame:
    """Categories from each source's latest parsable analysis, for catalogued tables."""
    parsed = extract_analysis(replies).filter(~F.col("parse_error"))
    latest = parsed.groupBy("source_id").agg(F.max("requested_at").alias("requested_at"))
    entries = (parsed.join(latest, ["source_id", "requested_at"])
               .select("source_id", F.explode("classifications").alias("c"))
               .select("source_id", F.col("c.table").alias("table_name"), F.col("c.category").alias("label"))
               .filter(F.col("label").isin(*CATEGORIES))
               .dropDuplicates(["source_id", "table_name"]))
    tables = columns.select("source_id", "table_name").distinct()
    return entries.join(tables, ["source_id", "table_name"], "left_semi")


def fit_roles(features: DataFrame, labels: DataFrame, seed: int = 7) -> PipelineModel:
    training = features.join(labels, ["source_id", "table_name"])
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=30, maxDepth=10,
                                    seed=seed)
    pipeline = Pipeline(stages=[indexer, assembler, forest])
    model = pipeline.fit(training)
    return model


def predict_roles(model: PipelineModel, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    predicted = model.transform(features)
    back = IndexToString(inputCol="prediction", outputCol="category", labels=labels)
    out = back.transform(predicted)
    return out.select("source_id", "table_name",
                      F.when(F.col("category").isin(*CATEGORIES), F.col("category"))
                      .otherwise(F.lit("master_data")).alias("category"))


def agreement(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of labelled tables predicted correctly, overall and per label."""
    joined = predictions.join(labels, ["source_id", "table_name"])
    per_label = joined.groupBy("label").agg(
        F.count("*").alias("n_labels"), F.avg((F.col("category") == F.col("label")).cast("double")).alias("agreement"))
    overall = joined.agg(F.lit("all").alias("label"), F.count("*").alias("n_labels"),
                         F.avg((F.col("category") == F.col("label")).cast("double")).alias("agreement"))
    return overall.unionByName(per_label)


def held_out_agreement(features: DataFrame, labels: DataFrame, folds: int = 3, seed: int = 7) -> DataFrame:
    """Agreement of predictions made by models that never saw the table's source.

    Labelled tables are split into ``folds`` groups by a hash of their
    source, so tables of one source (which share naming habits) are never
    both fitted and scored. Each group is predicted by a forest fitted on the
    others; the predictions are scored together like :func:`agreement`.
    """
    fold = F.pmod(F.xxhash64("source_id"), F.lit(folds))
    labelled = labels.withColumn("_fold", fold)
    scored = []
    for k in range(folds):
        model = fit_roles(features, labelled.filter(F.col("_fold") != k).drop("_fold"), seed)
        held = features.join(labelled.filter(F.col("_fold") == k).select("source_id", "table_name"),
                             ["source_id", "table_name"], "left_semi")
        scored.append(predict_roles(model, held))
    predictions = scored[0]
    for frame in scored[1:]:
        predictions = predictions.unionByName(frame)
    return agreement(predictions, labels)
