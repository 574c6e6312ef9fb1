"""Account storage, with one CSV store per role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import column_key
from rooftally.operators.accounts import REGISTERED, validate_signups
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.sources.folders import write_and_read, write_parquet
from rooftally.sources.outputs import MAX_APPENDED_FOLDERS, OutputStore

# Schema of an account file. The password column holds hashes.
ACCOUNT_FILE_SCHEMA = {"name": "string", "email": "string", "password": "string"}
_OUTCOME_SCHEMA = {
    "signup_id": "bigint",
    "status": "string",
    "name": "string",
    "email": "string",
    "password_hash": "string",
}


def _as_account_file(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("name", "email", "password_hash AS password")


class AccountStore:
    """Stores one role's accounts. Each change appends CSV files under ``accounts`` and outcomes under ``signups``."""

    def __init__(
        self,
        outputs: OutputStore,
        role: str,
        initial_accounts: DataFrame,
        max_folders: int = MAX_APPENDED_FOLDERS,
    ):
        self._versions = outputs.versions(f"{column_key(role)}_accounts")
        self._role = role
        self._initial = initial_accounts
        self._max_folders = max_folders

    def _create_if_missing(self) -> None:
        if not self._versions.latest():
            with self._versions.append() as path:
                write_csv(
                    _as_account_file(
                        self._initial.filter(F.col("user_role") == self._role)
                    ),
                    f"{path}/accounts",
                )

    def read(self) -> DataFrame:
        """Read the account file. If it is missing, seed it with the role's initial accounts, or just a header."""
        self._create_if_missing()
        return read_csv(
            self._versions.spark, self._versions.parts("accounts"), ACCOUNT_FILE_SCHEMA
        )

    def registrations(self) -> DataFrame:
        """Return the successful sign-ups."""
        return self._versions.read_all(_OUTCOME_SCHEMA, "signups").filter(
            F.col("status") == REGISTERED
        )

    def all_accounts(self) -> DataFrame:
        """Return the initial accounts of all roles plus this store's registrations, which are numbered after them."""
        if not self._versions.latest():
            return self._initial
        registered = self.registrations()
        last_account_no = self._initial.selectExpr(
            "coalesce(max(account_no), 0)"
        ).first()[0]
        first_signup_id = registered.selectExpr("least(min(signup_id), 1)").first()[0]
        account_no = F.col("signup_id") + (last_account_no + 1 - first_signup_id)
        new_accounts = registered.withColumns(
            {"account_no": account_no, "user_role": F.lit(self._role)}
        )
        return self._initial.union(new_accounts.select(self._initial.columns))

    def register(self, signups: DataFrame) -> DataFrame:
        """Create an account for each valid sign-up with an unregistered email, and return every sign-up's outcome."""
        self._create_if_missing()
        with self._versions.append() as path:
            outcomes = write_and_read(
                validate_signups(signups, self.read()), f"{path}/signups"
            )
            write_csv(
                _as_account_file(outcomes.filter(F.col("status") == REGISTERED)),
                f"{path}/accounts",
            )
        self._versions.compact(self._copy_all, self._max_folders)
        return outcomes

    def _copy_all(self, path: str) -> None:
        write_csv(self.read(), f"{path}/accounts")
        write_parquet(
            self._versions.read_all(_OUTCOME_SCHEMA, "signups"), f"{path}/signups"
        )
