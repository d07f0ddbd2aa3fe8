"""Reconcile a new download against the stored reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, when

from beatbook.operators.skew import HotKeys
from beatbook.schema import INCIDENT_FIELDS

# Up to 18 digits always fit in a bigint.
_REPORT_ID = r"\A\d{1,18}\z"


def export_reconcile(
    download: DataFrame, reports: DataFrame, fields: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Classify each downloaded report as ``new``, ``same`` or ``changed``, listing changed fields.

    Records without a plain numeric id are dropped, and nulls are treated as empty strings. All of
    an id's records match a stored value if and only if their min and max do, so the download is
    aggregated to one row per id before the join. Stored rows with hot keys are deduplicated too.
    """
    coalesced_fields = [f"coalesce({field}, '') AS {field}" for field in fields]
    min_max_aggs = [
        array(F.min(field), F.max(field)).alias(f"{field}_range") for field in fields
    ]
    downloaded = (
        download.filter(col("report_id").rlike(_REPORT_ID))
        .selectExpr("try_cast(report_id AS bigint) AS report_id", *coalesced_fields)
        .groupBy("report_id")
        .agg(count("*").alias("records"), *min_max_aggs)
    )
    stored = HotKeys.find(reports, "report_id").split(
        reports.selectExpr("report_id", *coalesced_fields, "true AS stored"),
        ordinary=lambda df: df,
        hot=lambda df: df.distinct(),
    )
    field_diffs = (
        when(col(f"{name}_range") != array(name, name), name) for name in fields
    )
    changed = col("changed_fields")
    status = (
        when(changed.isNull(), "new").when(changed == "", "same").otherwise("changed")
    )
    return (
        downloaded.join(stored, "report_id", "left")
        .withColumn("changed_fields", when(col("stored"), concat_ws(",", *field_diffs)))
        .select("report_id", "records", status.alias("status"), "changed_fields")
        .distinct()
    )
