"""Feature engineering, PCA and clustering for outlet attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from sparrowmill.functions.values import (
    all_of,
    first_match,
    is_true,
    ordinal_encode,
    one_hot_encode,
)
from sparrowmill.operators.clustering import cluster_points
from sparrowmill.operators.components import principal_components
from sparrowmill.operators.scaling import fit_min_max
from sparrowmill.sources.tables import read_table

# Labels in the attribute export: ordinal levels from lowest to highest, and the four main channels.
MISSING_VALUE_MARKER = "S/D"
ORDINAL_LEVELS = {
    "business_segment": ("MinimalUsage", "MediumUsage", "HighUsage", "PowerUsage"),
    "nse": ("Bajo", "Medio", "Alto"),
    "segmento_unico": (
        "1.Inactivos",
        "2.Masivos",
        "3.Potenciales",
        "4.Activos",
        "5.Select",
    ),
}
CHANNELS = {
    "canal_autoservicio": "Autoservicio",
    "canal_comida": "COMIDA",
    "canal_kioscos": "Kioscos/Maxikioscos",
    "canal_tradicional": "Tradicional",
}

MEASURES = ("total_volumen", "skus_per_order", "skus_total")
SCALED_FEATURES = (
    "business_segment",
    *MEASURES,
    "concentracion",
    "nse",
    "segmento_unico",
)
COMPONENT_COLUMNS = ("pc_1", "pc_2", "pc_3", "pc_4", "pc_5")
NUM_CLUSTERS = 10


def has_data() -> Column:
    """Check that an outlet has no missing-value markers and has a non-null segment and channel."""
    marker_checks = [
        ~col(column).eqNullSafe(MISSING_VALUE_MARKER)
        for column in ("concentracion", "nse")
    ]
    return all_of(
        [*marker_checks, col("segmento_unico").isNotNull(), col("canal").isNotNull()]
    )


def build_eligibility_checks() -> dict[str, Column]:
    """Return the checks an outlet must pass to be encoded, keyed by exclusion reason."""
    level_checks = {
        column: col(column).isin(*levels) for column, levels in ORDINAL_LEVELS.items()
    }
    return {
        "concentracion": col("concentracion").rlike(r"\A[0-9]+(\.[0-9]+)?\z"),
        "nse": level_checks["nse"],
        "segmento_unico": level_checks["segmento_unico"],
        "canal": col("canal").isin(*CHANNELS.values()),
        "other": level_checks["business_segment"]
        & all_of(col(measure).isNotNull() for measure in MEASURES),
    }


def exclusion_reason() -> Column:
    """Return the name of the first eligibility check an outlet fails, or 'served' if all pass."""
    return first_match(
        {name: ~is_true(check) for name, check in build_eligibility_checks().items()},
        "served",
    )


def build_feature_matrix(attributes: DataFrame) -> DataFrame:
    """Encode each eligible outlet as eleven features scaled to [0, 1]."""
    ordinal_features = {
        column: ordinal_encode(col(column), levels)
        for column, levels in ORDINAL_LEVELS.items()
    }
    encoded = (
        attributes.where(all_of(build_eligibility_checks().values()))
        .withColumns(ordinal_features | one_hot_encode(col("canal"), CHANNELS))
        .withColumn("concentracion", col("concentracion").try_cast("double"))
        .select("poc", *SCALED_FEATURES, *CHANNELS)
    )
    return encoded.withColumns(fit_min_max(encoded, SCALED_FEATURES).columns())


def compute_outlet_components(attributes: DataFrame) -> DataFrame:
    """Project each eligible outlet's features onto the first five principal components."""
    features = array(*SCALED_FEATURES, *CHANNELS)
    return principal_components(
        build_feature_matrix(attributes), features, COMPONENT_COLUMNS
    ).select("poc", *COMPONENT_COLUMNS)


def cluster_outlets(
    attributes: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each eligible outlet's cluster assignment, cluster size and distance to the centroid."""
    return cluster_points(
        compute_outlet_components(attributes), COMPONENT_COLUMNS, num_clusters
    ).drop(*COMPONENT_COLUMNS)


def outlet_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode outlet attributes as numeric features scaled to [0, 1]."""
    return build_feature_matrix(read_table(spark, data_dir, "outlet_attributes"))


def outlet_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the eleven outlet features to five principal components."""
    return compute_outlet_components(read_table(spark, data_dir, "outlet_attributes"))


def outlet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outlets into ten clusters by attribute similarity."""
    return cluster_outlets(read_table(spark, data_dir, "outlet_attributes"))
