"""The staging table, which holds the labelled rows of every import for review before and after publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweir.operators.skew import lookup_join
from tallyweir.storage.tables import Commit, StoredTable

STAGING_SCHEMA = (
    "import_id bigint, source string, row_idx bigint, account_id string, date date, signed_cents bigint, "
    "name string, reason string, raw struct<date: string, amount: string, name: string>, status string, "
    "category string, category_id string"
)


class StagingTable(StoredTable):
    """Labelled import rows. Files are sorted by ``import_id``, so reading one import skips unrelated Parquet pages."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{STAGING_SCHEMA}, restaged boolean")

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write complete imports, superseding their previous rows, and return them read back from storage."""
        return self._add(rows, restaged=True)

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append rows to imports that arrive incrementally, and return them read back from storage."""
        return self._add(rows, restaged=False)

    def read(
        self, first_import: int | None = None, last_import: int | None = None
    ) -> DataFrame:
        """Return the current rows of all imports, of ``first_import`` only, or of an inclusive range of import IDs."""
        commits = self.live_commits()
        rows = self._scan(commits)
        if first_import is not None:
            upper_bound = first_import if last_import is None else last_import
            rows = rows.filter(col("import_id").between(first_import, upper_bound))
        return (_exclude_superseded(rows) if len(commits) > 1 else rows).drop(
            "restaged", "commit"
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        partitioned = (
            _exclude_superseded(self._scan(commits))
            .drop("commit")
            .repartitionByRange("import_id", "row_idx")
        )
        return partitioned.sortWithinPartitions("import_id", "row_idx")

    def _add(self, rows: DataFrame, restaged: bool) -> DataFrame:
        sorted_rows = rows.withColumn("restaged", lit(restaged)).sortWithinPartitions(
            "import_id", "row_idx"
        )
        return self.append(sorted_rows).drop("restaged")


def _exclude_superseded(rows: DataFrame) -> DataFrame:
    """Filter out rows whose import was restaged by a later commit."""
    latest_restages = (
        rows.filter("restaged").groupBy("import_id").agg(F.max("commit").alias("since"))
    )
    return (
        lookup_join(rows, latest_restages, ["import_id"])
        .filter("since is null or commit >= since")
        .drop("since")
    )
