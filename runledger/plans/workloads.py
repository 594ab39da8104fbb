"""Workload profiles: cluster applications by their resource mix.

Each application is described by how it spends its executor run time: the
share spent on CPU, and input, shuffle and spill bytes per second of run
time.  Rates are log-scaled (they span many orders of magnitude) and
standardized, then grouped with Spark ML's distributed k-means.  Each cluster
is labelled by the feature its centre stands out on most, which is what a
capacity planner needs: CPU-bound, input-heavy, shuffle-heavy or spill-heavy
runs want different executor shapes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import app_name_key, zero_if_null
from runledger.operators.merge import first_per_key
from runledger.schemas import APPLICATION_METRICS, column_names

APP = "spark_app_id"
FEATURES = ["cpu_share", "input_mb_per_s", "shuffle_mb_per_s", "spill_mb_per_s"]
# A centre "stands out" on a feature half a standard deviation above the mean.
STANDS_OUT = 0.5
PROFILE_NAMES = {
    "cpu_share": "cpu-bound",
    "input_mb_per_s": "input-heavy",
    "shuffle_mb_per_s": "shuffle-heavy",
    "spill_mb_per_s": "spill-heavy",
}


def workload_features(apps: DataFrame) -> DataFrame:
    """One row per application with run time: its resource-mix features."""
    one = first_per_key(
        apps.filter(F.col(APP).isNotNull()),
        [APP],
        [F.struct(F.col("created_at").isNull(), F.col("created_at"))],
        column_names(APPLICATION_METRICS),
    )
    run_ms = zero_if_null(F.col("total_executor_run_time")).cast("double")
    run_s = run_ms / 1000.0
    mib = 1048576.0
    return one.filter(run_ms > 0).select(
        APP,
        app_name_key("app_name").alias("app_name"),
        (zero_if_null(F.col("total_executor_cpu_time")).cast("double") / (run_ms * 1e6)).alias("cpu_share"),
        (zero_if_null(F.col("total_input_bytes")).cast("double") / mib / run_s).alias("input_mb_per_s"),
        (
            (zero_if_null(F.col("total_shuffle_read_bytes")) + zero_if_null(F.col("total_shuffle_write_bytes"))).cast(
                "double"
            )
            / mib
            / run_s
        ).alias("shuffle_mb_per_s"),
        (
            (zero_if_null(F.col("total_memory_spilled")) + zero_if_null(F.col("total_disk_spilled"))).cast("double")
            / mib
            / run_s
        ).alias("spill_mb_per_s"),
    )


def workload_clusters(apps: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each application with run time to one of ``k`` workload profiles.

    Columns: spark_app_id, app_name, cluster, profile, the four raw features,
    and ``distance`` to the cluster centre in the scaled feature space.
    """
    feats = workload_features(apps)
    scaled_inputs = feats.select(
        "*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_log_{c}") for c in FEATURES]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_log_{c}" for c in FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster", maxIter=50),
        ]
    )
    model = pipeline.fit(scaled_inputs)
    centers = model.stages[-1].clusterCenters()
    # One row per cluster (k rows): the centre and its dominant feature.
    spark = apps.sparkSession
    center_rows = []
    for i, c in enumerate(centers):
        values = [float(v) for v in c]
        top = max(range(len(FEATURES)), key=lambda j: values[j])
        profile = PROFILE_NAMES[FEATURES[top]] if values[top] > STANDS_OUT else "light"
        center_rows.append((i, profile, values))
    center_df = spark.createDataFrame(center_rows, "cluster int, profile string, _center array<double>")
    assigned = model.transform(scaled_inputs).withColumn("_xa", vector_to_array("_x"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("_xa", "_center", lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    out = assigned.join(F.broadcast(center_df), "cluster").select(
        APP, "app_name", F.col("cluster").cast("int"), "profile", *FEATURES, dist.alias("distance")
    )
    return out


def workload_profile_summary(clusters: DataFrame) -> DataFrame:
    """Per cluster: applications and the median of each raw feature."""
    return clusters.groupBy("cluster", "profile").agg(
        F.count(F.lit(1)).alias("applications"),
        *[F.percentile_approx(c, 0.5).alias(f"median_{c}") for c in FEATURES],
    )
