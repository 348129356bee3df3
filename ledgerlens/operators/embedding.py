"""Two-dimensional map of records by attribute similarity (principal components).

Records become numeric vectors (one-hot status and kind, log amount, planned
duration, list sizes), are standardised, and projected on their first two principal
components with Spark ML, whose covariance is a distributed tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import flexible_date
from ledgerlens.schema import LIST_COLUMNS, ROW_ID
from ledgerlens.session import materialize


def attribute_features(df: DataFrame) -> DataFrame:
    start = flexible_date(F.col("planned_start"))
    end = flexible_date(F.col("planned_end"))
    numeric = {
        "_log_amount": F.coalesce(F.log10(F.when(F.col("investment") > 0, F.col("investment"))), F.lit(0.0)),
        "_has_amount": F.coalesce(F.col("investment") > 0, F.lit(False)).cast("double"),
        "_days": F.coalesce(F.datediff(end, start).cast("double"), F.lit(0.0)),
        "_has_days": F.datediff(end, start).isNotNull().cast("double"),
    }
    for c in LIST_COLUMNS:
        numeric[f"_n_{c}"] = F.coalesce(F.size(F.col(c)).cast("double"), F.lit(0.0))
    return df.select(
        ROW_ID,
        F.coalesce(F.col("situacao"), F.lit("(none)")).alias("_status"),
        F.coalesce(F.col("natureza"), F.lit("(none)")).alias("_kind"),
        *[v.alias(k) for k, v in numeric.items()],
    )


def embedding_map(df: DataFrame, seed_columns=None) -> DataFrame:
    """``(row_id, x, y)``: the first two principal components of the records'
    standardised attribute vectors."""
    feats = attribute_features(df).transform(materialize)
    if feats.isEmpty():
        return df.sparkSession.createDataFrame([], f"{ROW_ID} bigint, x double, y double")
    numeric = [c for c in feats.columns if c.startswith("_") and c not in ("_status", "_kind")]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["_status", "_kind"], outputCols=["_si", "_ki"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_si", "_ki"], outputCols=["_so", "_ko"], handleInvalid="keep"),
            VectorAssembler(inputCols=["_so", "_ko", *numeric], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True),
            PCA(k=2, inputCol="_std", outputCol="_pc"),
        ]
    )
    model = pipeline.fit(feats)
    projected = model.transform(feats).select(ROW_ID, vector_to_array("_pc").alias("_pc"))
    return projected.select(ROW_ID, F.col("_pc")[0].alias("x"), F.col("_pc")[1].alias("y"))
