"""Sign-up validation, login authentication and data quality checks for the account files.

Passwords are hashed in the first projection, so plaintext is never written to a shuffle file or table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.hashing import password_hash
from rooftally.functions.text import strip_text, normalize_text
from rooftally.operators.groups import filter_new_keys, lookup_join, deduplicate_events

REGISTERED = "registered"

_SHA256_HEX = r"\A[0-9a-f]{64}\z"


def validate_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each sign-up a ``status``. For each email without an account, the earliest valid sign-up is registered."""
    rejection = F.when(
        ~F.expr("password = re_password").eqNullSafe(True), "password_mismatch"
    ).when(strip_text("email").isNull(), "blank_email")
    hashed = signups.select(
        "signup_id",
        "signed_up_at",
        "name",
        "email",
        rejection.alias("refusal"),
        password_hash("password").alias("hash"),
    )
    earliest_id = F.expr(
        "min_by(signup_id, struct(signed_up_at, signup_id)) AS signup_id"
    )
    first_valid_signups = (
        hashed.filter("refusal IS NULL").groupBy("email").agg(earliest_id)
    )
    accepted = filter_new_keys(first_valid_signups, accounts, "email").selectExpr(
        "signup_id", "true AS won"
    )
    return (
        deduplicate_events(hashed, "signup_id")
        .join(accepted, "signup_id", "left")
        .selectExpr(
            "signup_id",
            f"coalesce(refusal, if(won, '{REGISTERED}', 'already_registered')) AS status",
            "name",
            "email",
            "if(won, hash, NULL) AS password_hash",
        )
    )


def authenticate_logins(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Check each attempt against the first account with the same role whose email or name matches the login name.

    Exploding each account into both keys turns the "email or name" condition into an equi-join. Keeping only the
    first account per key prevents join fan-out when accounts share a name.
    """
    exploded = accounts.withColumn(
        "login_name", F.explode(F.array("email", "name"))
    ).filter("login_name != ''")
    first_accounts = exploded.groupBy("login_name", "user_role").agg(
        F.min_by(F.struct("account_no", "name", "password_hash"), "account_no").alias(
            "account"
        )
    )
    hashed = attempts.select(
        "attempt_id", "user_role", "login_name", password_hash("password").alias("hash")
    )
    joined = lookup_join(
        deduplicate_events(hashed, "attempt_id"),
        first_accounts,
        ["login_name", "user_role"],
    )
    checked = joined.withColumn(
        "success", F.expr("coalesce(account.password_hash = hash, false)")
    )
    return checked.selectExpr(
        "attempt_id",
        "account.account_no",
        "success",
        "if(success, account.name, NULL) AS user_name",
    )


def find_duplicate_emails(accounts: DataFrame) -> DataFrame:
    """Find groups of accounts within a role whose emails are blank or equal ignoring case and outer whitespace."""
    groups = accounts.groupBy(
        "user_role", F.coalesce(normalize_text("email"), F.lit("")).alias("email_key")
    ).agg(
        F.count("*").alias("account_count"),
        F.min("account_no").alias("first_account_no"),
        F.count_distinct("email").alias("spellings"),
        F.count_distinct("password_hash").alias("password_count"),
    )
    return groups.filter("account_count > 1")


def summarize_account_store(stored_accounts: DataFrame) -> DataFrame:
    """Return one row of data quality counts for an account store, even if the store is empty."""
    checked = stored_accounts.select(
        F.when(strip_text("email").isNotNull(), F.col("email")).alias("email"),
        F.col("password").rlike(_SHA256_HEX).alias("is_hash"),
    )
    return checked.selectExpr(
        "count(*) AS account_count",
        "count_if(email IS NULL) AS blank_emails",
        "count(DISTINCT email) AS distinct_emails",
        "count_if(is_hash IS NOT TRUE) AS bad_hashes",
    )
