"""Storage for the records ingested from uploaded listing files."""

from pyspark.sql import DataFrame

from rooftally.operators.uploads import parse_records
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.folders import write_parquet
from rooftally.sources.outputs import OutputStore

_POSITION_SCHEMA = {"file_id": "bigint", "record_no": "int"}
_ACCEPTED_PARTITION = "outcome=accepted"
_QUARANTINED_PARTITION = "outcome=quarantined"


class UploadStore:
    """Stores each load as one Parquet table, partitioned into accepted and quarantined records."""

    def __init__(self, outputs: OutputStore):
        self._versions = outputs.versions("uploaded_listings")

    def accepted(self) -> DataFrame:
        """Return the valid records as typed listing columns."""
        return self._versions.read_all(
            {**_POSITION_SCHEMA, **LISTING_FIELDS}, _ACCEPTED_PARTITION
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        return self._versions.read_all(
            {**_POSITION_SCHEMA, "reason": "string", "record_text": "string"},
            _QUARANTINED_PARTITION,
        )

    def load(self, records: DataFrame) -> None:
        """Parse and store data records that haven't been loaded yet, including late arrivals from a known file.

        Headers are never stored, so they survive the anti join and remain available for parsing late records.
        """
        with self._versions.append() as path:
            loaded_keys = self._versions.read_all(
                _POSITION_SCHEMA, _ACCEPTED_PARTITION, _QUARANTINED_PARTITION
            )
            write_parquet(
                parse_records(
                    records.join(loaded_keys, list(_POSITION_SCHEMA), "left_anti")
                ),
                path,
                "outcome",
            )
