"""Export jobs: the typed policy table as CSV for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.csv_io import read_csv, write_csv
from claimlens.sources.publish import new_folder
from claimlens.sources.tables import policy_records


def policy_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy table as UTF-8 CSV with a header; return it read back."""
    policies = policy_records(spark, data_dir)
    folder = new_folder(spark, "exports", "policy_records_csv")
    write_csv(policies, folder)
    return read_csv(spark, folder, policies.schema)


POLICY_CSV_EXPORT_SQL = "SELECT * FROM policy_records"
