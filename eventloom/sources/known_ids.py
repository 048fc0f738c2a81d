"""An index of a table's event IDs, used to deduplicate a batch without shuffling the stored IDs.

The index is a single-column Spark bucketed table. It is derived data, updated from the source
table's commits before each lookup. Duplicate IDs left by an interrupted update are harmless.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from eventloom.sources.files import Folder
from eventloom.sources.tables import AppendTable

BUCKETS_FILE = "buckets"
CREATE_TABLE_SQL = """
    CREATE TABLE {name} (event_id STRING) USING parquet
    CLUSTERED BY (event_id) INTO {buckets} BUCKETS LOCATION :folder
"""


class EventIdIndex:
    """A bucketed index of the lowercase event IDs in `table`, stored in its own directory.

    The bucket count is fixed at the session's shuffle partition count when the index is created.
    """

    def __init__(self, table: AppendTable, path: str):
        self._table, self._spark = table, table.spark
        self._folder = Folder(table.spark, path)

    def _buckets(self) -> int:
        if not self._folder.has(BUCKETS_FILE):
            conf_keys = (
                "spark.sql.shuffle.partitions",
                "spark.sql.sources.bucketing.maxBuckets",
            )
            num_buckets = min(int(self._spark.conf.get(key)) for key in conf_keys)
            self._folder.publish_text(BUCKETS_FILE, str(num_buckets))
        return int(self._folder.read_text(BUCKETS_FILE))

    def _catch_up(self, table_name: str, num_buckets: int) -> None:
        version = self._table.version()
        indexed_version = next(
            (n for n in range(version, 0, -1) if self._folder.has(f"through/{n}")), 0
        )
        if indexed_version < version:
            ids = self._table.read(indexed_version, version).select(
                lower("event_id").alias("event_id")
            )
            ids.repartition(num_buckets, "event_id").write.insertInto(table_name)
            self._folder.write_text(f"through/{version}", "")

    @contextmanager
    def _registered(self, num_buckets: int) -> Iterator[str]:
        """Temporarily register the index in the catalog, which Spark requires for bucketing.

        The table is external, so dropping it leaves the data files in place.
        """
        table_name = f"known_ids_{uuid4().hex}"
        folder = Folder(self._spark, self._folder.path_of("ids"))
        folder.create()
        self._spark.sql(
            CREATE_TABLE_SQL.format(name=table_name, buckets=num_buckets),
            {"folder": folder.path},
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def unknown(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose event ID is not in the table.

        Candidate IDs must be distinct and lowercase. A shuffle hash join streams each bucket of
        stored IDs against the matching partition of the batch, which avoids a sort.
        """
        num_buckets = self._buckets()
        with self._registered(num_buckets) as table_name:
            self._catch_up(table_name, num_buckets)
            stored_ids = self._spark.table(table_name)
        batch = candidates.repartition(num_buckets, "event_id")
        duplicate_ids = stored_ids.join(
            batch.select("event_id").hint("shuffle_hash"), "event_id", "left_semi"
        )
        return batch.join(duplicate_ids.hint("shuffle_hash"), "event_id", "left_anti")
