"""Batch jobs for customer and owner accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import accounts
from rooftally.schema import CUSTOMER_ROLE, ROLES
from rooftally.session import run_concurrently
from rooftally.workspace import Workspace


def load_account_stores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize each role's account file if missing, and count its accounts, blank emails and invalid hashes."""
    workspace = Workspace(spark, input_dir, output_dir)

    def summarize_role(role: str) -> DataFrame:
        return accounts.summarize_account_store(
            workspace.account_store(role).read()
        ).select(F.lit(role).alias("user_role"), "*")

    customers, owners = run_concurrently(spark, summarize_role, ROLES)
    return customers.union(owners)


def register_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create one customer account per email from valid sign-ups, and return each sign-up's outcome."""
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.account_store(CUSTOMER_ROLE)
    return store.register(workspace.table("signups"))


def check_logins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authenticate each login attempt by name or email and password hash, within the selected role."""
    workspace = Workspace(spark, input_dir, output_dir)
    attempts = workspace.table("login_attempts")
    return accounts.authenticate_logins(attempts, workspace.accounts())


def duplicate_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate accounts missed by sign-up's exact email match: blank emails, or case and whitespace variants."""
    workspace = Workspace(spark, input_dir, output_dir)
    return accounts.find_duplicate_emails(workspace.accounts())
