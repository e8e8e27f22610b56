"""Incremental tracking of first-seen MAC addresses in the authentication log."""

from pyspark.sql import DataFrame, SparkSession

from portledger.functions import mac
from portledger.sources.known_keys import BucketedKeyStore
from portledger.sources.stored_table import StoredTable

_SCHEMA = "address string, id bigint, timestamp timestamp_ntz, username string, device_name string, passed string"


class FirstSeenTable:
    """A table holding the first authentication attempt for each normalized MAC address.

    The address history is much larger than any one extract, so it is bucketed and never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/newcomers", schema=_SCHEMA)
        self.known = BucketedKeyStore(spark, f"{path}/addresses")

    def merge(self, label: str, authentications: DataFrame) -> None:
        """Insert addresses not seen in earlier extracts. If interrupted, retry the same extract before any other."""
        attempts = authentications.select(
            mac.normalize("calling_station_id").alias("address"),
            "id",
            "timestamp",
            "username",
            "device_name",
            "passed",
        ).where(mac.is_complete("address"))
        self.table.commit(label, self.known.new_only(attempts, "address", ["id"]))
        self.known.add(self.table.read_batch(label), "address")

    def read(self) -> DataFrame:
        """Return the first-seen record for every address merged so far."""
        return self.table.read()
