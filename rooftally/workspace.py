"""Job-level access to the site's raw tables and the data added by earlier jobs."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rooftally.models.features import MODELS, ModelSpec
from rooftally.models.pricing import PricingModel
from rooftally.schema import CUSTOMER_ROLE
from rooftally.session import run_concurrently, enable_skew_join
from rooftally.sources import folders, tables
from rooftally.sources.outputs import OutputStore
from rooftally.stores.accounts import AccountStore
from rooftally.stores.listings import ListingStore
from rooftally.stores.models import ModelStore


@dataclass(frozen=True)
class Workspace:
    """Access to the read-only raw tables in ``input_dir`` and the results and stores in ``output_dir``."""

    spark: SparkSession
    input_dir: str
    output_dir: str | None = None

    def __post_init__(self) -> None:
        enable_skew_join(self.spark)

    @cached_property
    def outputs(self) -> OutputStore:
        """Where results go: ``output_dir``, or a new folder under ``spark.checkpoint.dir``."""
        return OutputStore(
            self.spark, self.output_dir or folders.new_temp_path(self.spark, "output")
        )

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return tables.read_table(self.spark, self.input_dir, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a streaming file source."""
        return tables.stream_table(self.spark, self.input_dir, name, files_per_batch)

    def listing_store(self) -> ListingStore:
        """Return the store that ingests submissions and uploads. Raw listings are optional for a new site."""
        raw_df = tables.read_optional_table(self.spark, self.input_dir, "listings")
        return ListingStore(
            self.outputs,
            raw_df,
            self.output_dir and tables.table_path(self.input_dir, "listings"),
        )

    def listings(self) -> DataFrame:
        """Return the current listings: the raw table plus merged uploads and ingested submissions."""
        if self.output_dir and (store := self.listing_store()).has_changes():
            return store.listings()
        return self.table("listings")

    def account_store(self, role: str) -> AccountStore:
        """Return the account store for a role. Raw accounts are optional for a new site."""
        return AccountStore(
            self.outputs,
            role,
            tables.read_optional_table(self.spark, self.input_dir, "accounts"),
        )

    def accounts(self) -> DataFrame:
        """Return the current accounts: the raw table plus newly registered customers."""
        return self.account_store(CUSTOMER_ROLE).all_accounts()

    def model_store(self, as_of: datetime.date) -> ModelStore:
        """Return the model store. Without ``output_dir``, it is shared per application, listings and date."""
        if self.output_dir:
            return ModelStore(self.outputs)
        signature = folders.signature(
            self.spark, [tables.table_path(self.input_dir, "listings")]
        )
        return ModelStore(
            OutputStore(
                self.spark,
                f"{folders.get_application_dir(self.spark)}/models-{as_of}-{signature}",
            )
        )

    def models(
        self, as_of: datetime.date, specs: Sequence[ModelSpec] = MODELS
    ) -> list[PricingModel]:
        """Load the saved models, training any missing ones as of the given date."""
        store = self.model_store(as_of)

        def load_or_train(spec: ModelSpec) -> PricingModel:
            return store.load(spec) or store.train(spec, self.listings(), as_of)

        return run_concurrently(self.spark, load_or_train, specs)
