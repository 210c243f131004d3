"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The page parsers and merges build wide projections (45-column report rows,
# 36-metric predicates). Catalyst's constraint propagation derives a
# constraint per alias and conjunct and grows combinatorially on such
# plans, stalling the optimizer; the constraints it would add here are only
# redundant NOT NULL filters, so it is switched off.
SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark
