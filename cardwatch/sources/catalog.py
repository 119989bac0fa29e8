"""Layer tables as tables of the catalog, with defaults for their service columns.

Users can query the tables by name and insert rows by hand: a version without
its own service values is live from now on, and staged rows carry the time.
Facts are partitioned by batch, so a load run again replaces what it appended.
Other tables change by pointing them at newly written files, so readers see
the old rows or the new ones.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import apply_job_conf
from cardwatch.sources.layers import HISTORY_NAMES, layers_of
from cardwatch.specs import OPEN_END

DEFAULTS = {"stage_dt": "localtimestamp()", "effective_from": "localtimestamp()",
            "effective_to": f"TIMESTAMP_NTZ'{OPEN_END}'", "deleted_flg": "'N'"}
MARKS = "load_marks"
_REACHED = "%Y%m%d%H%M%S"


def catalog_layers(table: str) -> dict[str, tuple[str, str]]:
    """Layer -> (table name, columns); facts have no key layer, and staged operations keep their file's name."""
    layers = layers_of(table)
    if table in HISTORY_NAMES:
        return layers
    columns = {layer: ddl if layer == "target" or table != "TRANSACTIONS" else f"{ddl}, file_name string"
               for layer, (_, ddl) in layers.items()}
    return {layer: (layers[layer][0], columns[layer]) for layer in ("staging", "target")}


class CatalogWarehouse:
    """The layer tables of one database, whose files lie under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")
        apply_job_conf(spark)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, tables: Sequence[str]) -> None:
        """Create the database and the missing tables, all empty; existing ones stay untouched."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        self._create(MARKS, "schema_name string, table_name string, last_update_dt timestamp_ntz")
        for table in tables:
            for layer, (name, columns) in catalog_layers(table).items():
                self._create(name, columns, by_batch=layer == "target" and table not in HISTORY_NAMES)

    def _create(self, table: str, columns: str, by_batch: bool = False) -> None:
        # Types such as decimal(18,2) hold commas without a blank.
        listed = [f"{c} DEFAULT {DEFAULTS[c.split()[0]]}" if c.split()[0] in DEFAULTS else c for c in columns.split(", ")]
        listed += ["batch string"] * by_batch
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({', '.join(listed)}) USING parquet"
                       + " PARTITIONED BY (batch)" * by_batch)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _fitted(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of ``table``, in its order and types."""
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.read(table).schema])

    def write_batches(self, table: str, rows: DataFrame) -> None:
        """Add rows to a fact; those of a ``batch`` that it already holds are replaced."""
        self._fitted(table, rows).write.insertInto(self.name(table), overwrite=True)

    def replace(self, table: str, rows: DataFrame, reached: dt.datetime | None = None) -> None:
        """Put ``rows``, which may be read from the table itself, in the place of all its rows.

        ``reached`` tells up to when the rows hold their source, and changes together with them.
        """
        stamp = f"{reached:{_REACHED}}-" if reached else ""
        path = f"{self.root}/{table}-versions/{stamp}{uuid.uuid4().hex}"
        self._fitted(table, rows).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")

    def reached(self, table: str) -> dt.datetime | None:
        """What ``replace`` was last told about ``table``."""
        location = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
                    .where("col_name = 'Location'").first()["data_type"])
        stamp = re.search(r"/(\d{14})-\w+$", location)
        return dt.datetime.strptime(stamp[1], _REACHED) if stamp else None
