"""One-time jobs that migrate a site's legacy CSV files to the raw tables.

Each job creates a table in ``input_dir`` and fails if it already exists. A source can be a file or a directory. Files
are read in filename order, each using its own header.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.parsing import csv_fields_sql
from rooftally.functions.text import column_key_sql
from rooftally.operators.uploads import INTERNAL_FILE_PARSERS, parse_records
from rooftally.schema import CUSTOMER_ROLE, LISTING_FIELDS, OWNER_ROLE, TABLE_SCHEMAS
from rooftally.session import run_concurrently
from rooftally.sources.csv_records import read_records
from rooftally.sources.folders import has_data, materialize, write_and_read
from rooftally.sources.outputs import OutputStore
from rooftally.sources.tables import SchemaError, empty_table, table_path
from rooftally.stores.accounts import ACCOUNT_FILE_SCHEMA
from rooftally.workspace import Workspace

log = logging.getLogger(__name__)


def _publish_and_get_accepted(
    outputs: OutputStore, name: str, parsed_df: DataFrame
) -> DataFrame:
    published_df = outputs.publish(name, parsed_df, "outcome")
    if quarantined_count := published_df.filter("outcome = 'quarantined'").count():
        log.warning(
            "Quarantined %d records in %s",
            quarantined_count,
            outputs.versions(name).latest(),
        )
    return published_df.filter("outcome = 'accepted'")


def import_listing_file(
    spark: SparkSession,
    input_dir: str,
    listings_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the listings table from a CSV file, normalizing header names and quarantining invalid records."""
    records = read_records(spark, listings_csv)
    parsed_df = parse_records(
        records,
        INTERNAL_FILE_PARSERS,
        materialize(records.filter("record_no = 0").hint("rebalance")),
    )
    accepted_df = _publish_and_get_accepted(
        Workspace(spark, input_dir, output_dir).outputs, "imported_listings", parsed_df
    )
    return write_and_read(
        accepted_df.selectExpr("position AS row_no", *LISTING_FIELDS),
        table_path(input_dir, "listings"),
    )


def _read_account_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an account file's data records with their parsed ``fields``, and a quarantine ``reason`` if malformed."""
    records = read_records(spark, path).withColumn(
        "fields", F.expr(csv_fields_sql("record_text"))
    )
    header = F.expr(f"transform(fields, field -> {column_key_sql('field')})")
    if invalid_header := records.filter(
        (F.col("record_no") == 0) & ~header.eqNullSafe(F.lit(list(ACCOUNT_FILE_SCHEMA)))
    ).first():
        raise SchemaError(
            f"{invalid_header.file} doesn't have the header {','.join(ACCOUNT_FILE_SCHEMA)}"
        )
    has_wrong_field_count = F.size("fields") != len(ACCOUNT_FILE_SCHEMA)
    reason = F.when(F.isnull("fields"), "broken_quoting").when(
        has_wrong_field_count, "wrong_field_count"
    )
    validated_df = records.filter("record_no > 0").withColumn("reason", reason)
    return validated_df.selectExpr(
        "*", "nvl2(reason, 'quarantined', 'accepted') AS outcome"
    )


def import_account_files(
    spark: SparkSession,
    input_dir: str,
    customers_csv: str,
    owners_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the accounts table from both account files, preserving record order and quarantining invalid records.

    A missing file is treated as empty.
    """
    outputs = Workspace(spark, input_dir, output_dir).outputs
    files = [
        (CUSTOMER_ROLE, customers_csv, "imported_customers"),
        (OWNER_ROLE, owners_csv, "imported_owners"),
    ]

    def load_accounts(file_index: int) -> DataFrame:
        role, path, output_name = files[file_index]
        if not has_data(spark, path):
            return empty_table(spark, TABLE_SCHEMAS["accounts"])
        field_exprs = (
            f"nullif(fields[{i}], '')" for i in range(len(ACCOUNT_FILE_SCHEMA))
        )
        accepted_df = _publish_and_get_accepted(
            outputs, output_name, _read_account_records(spark, path)
        )
        return accepted_df.selectExpr(
            f"2 * position + {file_index}", f"'{role}'", *field_exprs
        ).toDF(*TABLE_SCHEMAS["accounts"])

    customers, owners = run_concurrently(spark, load_accounts, range(len(files)))
    return write_and_read(customers.union(owners), table_path(input_dir, "accounts"))
