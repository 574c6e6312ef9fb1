"""Helpers for capturing all of a job's physical plans, including those of intermediate results."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.streaming import StreamingQuery

_CAPTURE_PROPERTY = "rooftally.tests.plans"
_ACTIONS = ("collect", "count", "isEmpty", "toArrow")
_captured_plans: dict[str, list[str]] = defaultdict(list)


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def find_listing_scans(plans: list[str]) -> list[set[str]]:
    """Return the columns read by each scan of the raw listings table."""
    scans = re.findall(
        r"FileScan parquet .*/listings\.parquet.*ReadSchema: struct<(.*)>",
        "\n".join(plans),
    )
    return [set(re.findall(r"(\w+):", read_schema)) for read_schema in scans]


def find_unscalable_operators(plans: list[str]) -> list[str]:
    """Return the Cartesian product, nested loop join and row-at-a-time Python UDF operators in the plans."""
    return re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast and AQE disabled, so small tables get the static plans of large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_shuffled_rows(executed_df: DataFrame, column: str) -> int:
    """Count shuffled rows containing ``column`` for a DataFrame already run in a :func:`session_without_broadcasts`."""
    total = 0
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def instrument_actions(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch writes, actions and streaming queries to record their plans in the enclosing :func:`noted_plans` block."""

    def with_plan_capture(original, explain=plan_of):
        def wrapper(instance):
            if capture_id := spark.sparkContext.getLocalProperty(_CAPTURE_PROPERTY):
                _captured_plans[capture_id].append(explain(instance))
            return original(instance)

        return wrapper

    monkeypatch.setattr(
        ClassicFrame, "write", property(with_plan_capture(ClassicFrame.write.fget))
    )
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        with_plan_capture(
            StreamingQuery.stop, lambda query: query._jsq.explainInternal(False)
        ),
    )
    for action in _ACTIONS:
        monkeypatch.setattr(
            ClassicFrame, action, with_plan_capture(getattr(ClassicFrame, action))
        )


@contextmanager
def noted_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plans executed in this block, including those from threads and streaming queries it starts."""
    spark.sparkContext.setLocalProperty(_CAPTURE_PROPERTY, capture_id := uuid4().hex)
    try:
        yield _captured_plans[capture_id]
    finally:
        spark.sparkContext.setLocalProperty(_CAPTURE_PROPERTY, None)
