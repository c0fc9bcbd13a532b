"""Combine the notable rows of each error profile into a single findings table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
)

from wheelsdown.sources.tables import union_all

AUDIT_SECTION = "train_only_audit"


class SectionSpec(NamedTuple):
    """Profile column names for a finding's subject, flight count and metric value, plus a SQL row filter."""

    subject: str
    n_flights: str
    value: str
    condition: str = "true"


SECTIONS = {
    "missed_delays_by_airline": SectionSpec(
        "airline", "n_delays", "fn_rate", "is_reliable"
    ),
    "missed_delays_by_hour": SectionSpec(
        "crs_dep_hour", "n_delays", "fn_rate", "is_worst"
    ),
    "missed_delays_by_origin": SectionSpec(
        "origin", "n_delays", "fn_rate", "worst_rank IS NOT NULL"
    ),
    "missed_delays_by_distance": SectionSpec("bin_no", "n_delays", "fn_rate"),
    "false_alarms_by_airline": SectionSpec(
        "airline", "n_on_time", "fp_rate", "is_reliable"
    ),
    "false_alarms_by_hour": SectionSpec("crs_dep_hour", "n_on_time", "fp_rate"),
    "auc_by_airline": SectionSpec("airline", "n_scored", "roc_auc"),
    "auc_by_hour": SectionSpec("crs_dep_hour", "n_scored", "roc_auc", "is_worst"),
}


def _build_section_rows(name: str, spec: SectionSpec, profile: DataFrame) -> DataFrame:
    worst_first = asc(spec.value) if spec.value == "roc_auc" else desc(spec.value)
    return profile.filter(spec.condition).select(
        "model_name",
        lit(name).alias("section"),
        col(spec.subject).cast("string").alias("subject"),
        col(spec.n_flights).alias("n_flights"),
        col(spec.value).alias("value"),
        row_number()
        .over(Window.partitionBy("model_name").orderBy(worst_first, spec.subject))
        .alias("worst_rank"),
    )


def _build_audit_rows(models: DataFrame, checks: Mapping[str, bool]) -> DataFrame:
    check_map = map_from_arrays(
        lit(list(checks)), lit([float(passed) for passed in checks.values()])
    )
    audit_df = models.select("model_name", explode(check_map).alias("subject", "value"))
    return audit_df.withColumn("section", lit(AUDIT_SECTION))


def summarize_findings(
    models: DataFrame, profiles: Mapping[str, DataFrame], checks: Mapping[str, bool]
) -> DataFrame:
    """Union the rows of all ``SECTIONS``, ranked worst first, with the audit check results for each of ``models``."""
    findings = union_all(
        _build_section_rows(name, spec, profiles[name])
        for name, spec in SECTIONS.items()
    )
    findings = findings.join(models, "model_name", "left_semi")
    return (
        findings.unionByName(
            _build_audit_rows(models, checks), allowMissingColumns=True
        )
        if checks
        else findings
    )
