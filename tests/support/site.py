"""A test harness for running Spark jobs and DuckDB queries against a directory of raw tables."""

from concurrent.futures import Executor, Future
from contextlib import nullcontext
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rooftally.definitions import prepend_views
from rooftally.jobs import Job
from rooftally.schema import TABLE_SCHEMAS
from tests.support.plans import noted_plans


class _JobRun(NamedTuple):
    frame: DataFrame
    table: pa.Table
    plans: list[str] | None


class Site:
    """Runs each job once with its default parameters and caches the result across tests."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        pool: Executor,
        note_plans: bool = False,
    ):
        self.input_dir = input_dir
        self._spark = spark
        self._pool = pool
        self._note_plans = note_plans
        self._runs: dict[Job, Future[_JobRun]] = {}
        self._database = duckdb.connect()
        for table_name in TABLE_SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{input_dir}/{table_name}.parquet')"
            )

    def _run(self, job: Job) -> _JobRun:
        with noted_plans(self._spark) if self._note_plans else nullcontext() as plans:
            result_df = job(self._spark, self.input_dir)
            return _JobRun(result_df, result_df.toArrow(), plans)

    def start(self, job: Job) -> Future[_JobRun]:
        if job not in self._runs:
            self._runs[job] = self._pool.submit(self._run, job)
        return self._runs[job]

    def frame(self, job: Job) -> DataFrame:
        return self.start(job).result().frame

    def table(self, job: Job) -> pa.Table:
        return self.start(job).result().table

    def plans(self, job: Job) -> list[str]:
        return self.start(job).result().plans

    def rows(self, job: Job) -> list[dict]:
        return self.table(job).to_pylist()

    def sql_table(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def sql(self, query: str) -> list[dict]:
        """Run a DuckDB query and return its rows. It may reference the views shared by the jobs' SQL definitions."""
        return self.sql_table(prepend_views(query)).to_pylist()

    def sql_columns(self, query: str) -> list[list]:
        """Like :meth:`sql`, but return one list of values per column."""
        return [
            column.to_pylist()
            for column in self.sql_table(prepend_views(query)).columns
        ]
