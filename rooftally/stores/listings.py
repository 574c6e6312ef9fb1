"""The listings store: the site's original listings, merged uploads and owner-submitted properties."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators import submissions as entry_form
from rooftally.operators.groups import filter_new_keys, deduplicate_events
from rooftally.operators.identifiers import (
    SUBMITTED_ID_PREFIX,
    InUse,
    get_used_ids,
    last_row_no,
)
from rooftally.operators.submissions import ADDED, EXISTS, REPEAT
from rooftally.operators.uploads import upsert_listings
from rooftally.schema import LISTINGS_SCHEMA, to_ddl
from rooftally.sources.folders import (
    materialize,
    read_back,
    scratch_table,
    signature,
    write_parquet,
)
from rooftally.sources.outputs import MAX_APPENDED_FOLDERS, OutputStore

MERGED_OUTPUT = "merged_listings"
_KEYS_OUTPUT = "listing_keys"

_OUTCOME_SCHEMA = {
    "submission_id": "bigint",
    "property_id": "string",
    "total_sqft_cost": "bigint",
    "maintenance_fee": "bigint",
}


class ListingStore:
    """Stores changes to the listings without modifying the originals.

    Each batch of submissions is one Parquet table partitioned by status. Its ``added`` partition holds the new
    listings, and all partitions together record the outcome of each submission. Merging uploads writes a full
    snapshot, which supersedes the originals included in the merge and all previously added rows.

    If ``originals_path`` is given, the keys used to deduplicate submissions are cached until those files change.
    """

    def __init__(
        self,
        outputs: OutputStore,
        originals: DataFrame,
        originals_path: str | None = None,
        max_folders: int = MAX_APPENDED_FOLDERS,
    ):
        self._outputs = outputs
        self._batches = outputs.versions("submitted_listings")
        self._merges = outputs.versions(MERGED_OUTPUT)
        self._originals = originals
        self._originals_path = originals_path
        self._max_folders = max_folders

    def _base(self) -> DataFrame:
        """Return the listings that submissions are appended to: the latest merge plus any originals not in it."""
        if not (path := self._merges.latest()):
            return self._originals
        spark = self._outputs.spark
        merged = spark.read.schema(
            to_ddl({**LISTINGS_SCHEMA, "outcome": "string"})
        ).parquet(f"{path}/rows")
        merged_row_nos = spark.read.schema("row_no bigint").parquet(f"{path}/covered")
        # Materialize so that Spark sees how small this side is and broadcasts it instead of shuffling the originals.
        unmerged_row_nos = materialize(
            self._originals.select("row_no").join(merged_row_nos, "row_no", "left_anti")
        )
        return (
            merged.filter("outcome = 'merged'")
            .drop("outcome")
            .union(self._originals.join(unmerged_row_nos, "row_no", "semi"))
        )

    def _merged_up_to(self) -> int | None:
        """Return the latest merge's ``row_no`` high-water mark. That row itself was dropped if it had no id."""
        return (
            self._outputs.read(MERGED_OUTPUT, "merged_up_to").first().row_no
            if self._merges.latest()
            else None
        )

    @cached_property
    def _keys(self) -> DataFrame:
        """Row numbers, ids and property keys of the base listings. Computing the keys scans nearly every column."""
        if not self._originals_path:
            return entry_form.compute_property_keys(self._base())
        label = signature(
            self._outputs.spark,
            filter(None, [self._originals_path, self._merges.latest()]),
        )
        if path := self._outputs.versions(_KEYS_OUTPUT).latest(label):
            return self._outputs.spark.read.parquet(path)
        return self._outputs.publish(
            _KEYS_OUTPUT, entry_form.compute_property_keys(self._base()), label=label
        )

    @cached_property
    def _taken_by_base(self) -> InUse:
        return get_used_ids(self._keys, SUBMITTED_ID_PREFIX).including_row(
            self._merged_up_to() or 0
        )

    def has_changes(self) -> bool:
        """Return whether any submission batches or upload merges have been committed."""
        return bool(self._batches.latest() or self._merges.latest())

    def added(self) -> DataFrame:
        """Return the listings created from submissions. Columns not on the form are null."""
        return self._batches.read_all(LISTINGS_SCHEMA, f"status={ADDED}")

    def listings(self) -> DataFrame:
        """Return all current listings."""
        added = self.added()
        high_water_mark = self._merged_up_to()
        return self._base().unionByName(
            added
            if high_water_mark is None
            else added.filter(F.col("row_no") > high_water_mark)
        )

    def outcomes(self) -> DataFrame:
        """Return every processed submission with its ``status`` and, unless that is ``exists``, its property id."""
        exists, repeat, added = (
            self._batches.read_all(_OUTCOME_SCHEMA, f"status={status}").withColumn(
                "status", F.lit(status)
            )
            for status in (EXISTS, REPEAT, ADDED)
        )
        return exists.union(repeat).union(added)

    def add(self, submissions: DataFrame, label: str | None = None) -> None:
        """Classify unprocessed submissions and store the new properties among them."""
        if label and self._batches.latest(label):
            return
        with self._batches.append(label) as path:
            new_submissions, used_ids = (
                deduplicate_events(submissions, "submission_id"),
                self._taken_by_base,
            )
            if self._batches.latest():
                new_submissions = filter_new_keys(
                    new_submissions, self.outcomes(), "submission_id"
                )
                used_ids = used_ids.including_row(last_row_no(self.added()))
            added_keys = self._batches.read_all(
                {"form_key": "binary", "property_id": "string"}, f"status={ADDED}"
            )
            with scratch_table(
                self._outputs.spark,
                entry_form.with_dedup_keys(entry_form.conform(new_submissions)),
            ) as batch:
                write_parquet(
                    entry_form.classify_submissions(
                        batch, self._keys, added_keys, used_ids
                    ),
                    path,
                    "status",
                )
        self._batches.compact(self._copy_batches, self._max_folders)

    def _copy_batches(self, path: str) -> None:
        for partition in (f"status={status}" for status in (EXISTS, REPEAT, ADDED)):
            if source_paths := self._batches.parts(partition):
                write_parquet(
                    self._outputs.spark.read.parquet(*source_paths),
                    f"{path}/{partition}",
                )

    def merge(self, uploaded: DataFrame) -> DataFrame:
        """Upsert all uploaded records into the original and added listings by property id, and return the result.

        Rows without an id can't be merged and are quarantined in a separate partition.
        """
        existing = self._originals.unionByName(self.added())
        high_water_mark = last_row_no(existing)
        merged = upsert_listings(existing, uploaded, high_water_mark)
        with self._merges.new() as path:
            write_parquet(merged, f"{path}/rows", "outcome")
            write_parquet(self._originals.select("row_no"), f"{path}/covered")
            write_parquet(
                self._outputs.spark.sql(f"SELECT bigint({high_water_mark}) AS row_no"),
                f"{path}/merged_up_to",
            )
        return read_back(merged, f"{path}/rows").filter("outcome = 'merged'")
