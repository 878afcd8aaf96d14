"""Jobs over stored model analyses of source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.operators import analysis as an
from tablecairn.operators import catalog as cat
from tablecairn.operators import roles
from tablecairn.operators.prompt_parts import prompt_parts
from tablecairn.session import run_folder
from tablecairn.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def extract_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.extract_analysis(_t(spark, base_dir, "analysis_replies"))


def analysis_prompt_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which prompt of its source shows each table to the model that analyses schemas."""
    return prompt_parts(_t(spark, base_dir, "raw_catalog_columns"), _t(spark, base_dir, "raw_catalog_constraints"))


def analysis_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.analysis_consistency(_t(spark, base_dir, "analysis_replies"), _t(spark, base_dir, "raw_catalog_columns"))


def schema_graph_annotated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schema documents with the latest analysis merged in; parse failures are data."""
    raw = [_t(spark, base_dir, n) for n in ("catalog_sources", "raw_catalog_columns", "raw_catalog_constraints",
                                            "raw_catalog_indexes")]
    docs = cat.schema_documents(*raw)
    notes = an.annotations(_t(spark, base_dir, "analysis_replies"), raw[1])
    empty_links = F.array().cast("array<struct<`from`:string,`to`:string,type:string,confidence:string,reason:string>>")
    empty_classes = F.array().cast("array<struct<`table`:string,category:string,color:string,reason:string>>")
    merged = (docs.join(notes, "source_id", "left")
              .withColumn("inferred_relationships", F.coalesce("inferred_relationships", empty_links))
              .withColumn("table_classifications", F.coalesce("table_classifications", empty_classes))
              .withColumn("parse_error", F.coalesce("parse_error", F.lit(True))))
    rendered = cat.document_json(merged, ["inferred_relationships", "table_classifications"]).select(
        "source_id", F.size("tables").alias("n_tables"), F.size("inferred_relationships").alias("n_inferred"),
        F.size("table_classifications").alias("n_classified"), "parse_error", "document")
    out_dir = out_dir or run_folder(spark, "annotated_documents")
    rendered.write.mode("overwrite").json(out_dir)
    return spark.read.schema(rendered.schema).json(out_dir)


def learn_table_roles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit roles on past classifications, store the model and its agreement, label every table."""
    columns = _t(spark, base_dir, "raw_catalog_columns")
    constraints = _t(spark, base_dir, "raw_catalog_constraints")
    features = roles.table_features(columns, constraints).cache()
    labels = roles.role_labels(_t(spark, base_dir, "analysis_replies"), columns).cache()
    model = roles.fit_roles(features, labels)
    out_dir = out_dir or run_folder(spark, "table_roles")
    model.write().overwrite().save(f"{out_dir}/model")
    predictions = roles.predict_roles(model, features)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/roles")
    written = spark.read.parquet(f"{out_dir}/roles")
    roles.agreement(written, labels).write.mode("overwrite").parquet(f"{out_dir}/agreement")
    return written
