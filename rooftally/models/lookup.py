"""Map the category values of each row to numbers using a lookup table."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.groups import lookup_join

MAX_INLINE_VALUES = 5_000
_MAX_INLINE_BYTES = 2**20


def constant_sql(value: object, data_type: str) -> str:
    """Return SQL for a nested Python value as a single literal. Spark constant-folds the parsing at planning time."""
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def _columns_to_join(table: DataFrame, max_inline: int) -> list[str]:
    """Return the columns that exceed the remaining value or byte budget after the smaller columns are inlined."""
    sizes = table.groupBy("column_name").agg(
        F.expr("sum(octet_length(category)) AS size"), F.count("*")
    )
    join_columns = []
    remaining_bytes = _MAX_INLINE_BYTES
    remaining_values = max_inline
    for name, size, count in sorted(
        sizes.collect(), key=lambda row: (row.size, row.column_name)
    ):
        if size <= remaining_bytes and count <= remaining_values:
            remaining_bytes = remaining_bytes - size
            remaining_values = remaining_values - count
        else:
            join_columns.append(name)
    return join_columns


class CategoryLookup:
    """A lookup backed by a table of ``scope``, ``column_name``, ``category``, ``frequency`` and ``value``.

    A small table is inlined in the query plan as a literal, which avoids a shuffle and works on streams.
    Free text in a categorical column can make the table arbitrarily large; such columns fall back to a join.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        max_inline: int = MAX_INLINE_VALUES,
    ):
        self.table = table
        self.columns = tuple(columns)
        self.value_type = dict(table.dtypes)["value"]
        # A small table of short values can always be inlined. Otherwise, check sizes before collecting the strings.
        short_value = F.when(
            F.octet_length("category") <= _MAX_INLINE_BYTES // MAX_INLINE_VALUES,
            F.col("category"),
        )
        entries, join_columns = (
            table.withColumn("category", short_value).limit(max_inline + 1).collect(),
            [],
        )
        if len(entries) > max_inline or any(
            entry.category is None for entry in entries
        ):
            join_columns = _columns_to_join(table, max_inline)
            entries = table.filter(~F.col("column_name").isin(join_columns)).collect()
        self.inline = {name: {} for name in self.columns if name not in join_columns}
        # Spark map lookups are linear scans, so put the most frequent values first.
        for entry in sorted(entries, key=lambda entry: -entry.frequency):
            self.inline[entry.column_name].setdefault(entry.scope, {})[
                entry.category
            ] = entry.value

    def apply(self, df: DataFrame, scope: str, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of the looked-up value for each column in order, with null for no match.

        ``scope`` is a SQL expression for the row's scope.
        """
        map_type = f"map<string,map<string,{self.value_type}>>"
        aliases = {
            name: f"_{name}_value" for name in self.columns if name not in self.inline
        }
        exprs = aliases | {
            name: f"{constant_sql(lookup, map_type)}[{scope}][{name}]"
            for name, lookup in self.inline.items()
        }
        for name, alias in aliases.items():
            entries = self.table.filter(F.col("column_name") == name)
            lookup = entries.selectExpr(
                "scope AS _scope", f"category AS {name}", f"value AS {alias}"
            )
            df = lookup_join(
                df.withColumn("_scope", F.expr(scope)), lookup, [name, "_scope"]
            )
        values_sql = ", ".join(exprs[name] for name in self.columns)
        return df.withColumn(output_col, F.expr(f"array({values_sql})")).drop(
            "_scope", *aliases.values()
        )
