"""Query a directory of input tables without Spark."""

import duckdb
import pandas as pd
import pyarrow as pa

from heritor.sources.tables import TABLE_SCHEMAS


class Catalogue:
    """Expose the Parquet tables under ``path`` as DuckDB views."""

    def __init__(self, path: str):
        self.path = path
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'"
            )

    def arrow(self, sql: str) -> pa.Table:
        return self._database.sql(sql).to_arrow_table()

    def frame(self, sql: str) -> pd.DataFrame:
        return self.arrow(sql).to_pandas()
