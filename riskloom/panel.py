"""Panel data: a DataFrame of dated statements with column role metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from riskloom.functions.arrays import pack_columns, quote, unpack_element, unpivot
from riskloom.schema import BINARY_FEATURES, CATEGORICAL_FEATURES, SchemaError


def _statement_sort_key(date_expr: str, statement_id_expr: str) -> Column:
    return expr(
        f"CAST(unix_micros(timestamp({date_expr})) AS decimal(18)) * {2**64} + {statement_id_expr}"
    )


@dataclass(frozen=True, eq=False)
class Panel:
    """Customer statements and the roles of their columns.

    ``keys`` identify a customer. A customer's history is their statements ordered by ``date`` and then by
    ``statement_id``. Rows with the same ``statement_id`` are duplicates.
    """

    statements: DataFrame
    keys: tuple[str, ...]
    date: str
    statement_id: str
    features: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(
        cls,
        statements: DataFrame,
        keys: Sequence[str] = ("customer_id",),
        date: str = "s_2",
        statement_id: str = "statement_id",
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> Panel:
        """Validate the schema and build a panel. All columns except the keys, date and statement id are features."""
        column_types = {field.name: field.dataType for field in statements.schema}
        id_columns = (*keys, date, statement_id)
        missing_columns = [
            name for name in (*id_columns, *categorical) if name not in column_types
        ]
        if missing_columns:
            raise SchemaError(f"the statements lack {', '.join(missing_columns)}")
        features = tuple(name for name in column_types if name not in id_columns)
        non_numeric_columns = [
            name for name in features if not isinstance(column_types[name], NumericType)
        ]
        if non_numeric_columns:
            raise SchemaError(
                f"features must hold numbers or numeric codes: {', '.join(non_numeric_columns)}"
            )
        return cls(
            statements, tuple(keys), date, statement_id, features, tuple(categorical)
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """Names of the non-categorical features, including binary flags."""
        return tuple(name for name in self.features if name not in self.categorical)

    def role(self, column: str) -> str:
        """Return the column's role: key, date, categorical, binary or numeric."""
        if column in (*self.keys, self.statement_id):
            return "key"
        if column == self.date:
            return "date"
        if column in self.categorical:
            return "categorical"
        return "binary" if column in BINARY_FEATURES else "numeric"

    def with_statements(self, statements: DataFrame) -> Panel:
        """Return a panel with the given statements and the same column roles."""
        return replace(self, statements=statements)

    def moment(self) -> Column:
        """Return a numeric sort key that orders statements by date and then by statement id."""
        return _statement_sort_key(quote(self.date), quote(self.statement_id))

    @staticmethod
    def first_moment(date_expr: str) -> Column:
        """Return the minimum possible sort key of a statement dated on or after the SQL expression ``date_expr``."""
        return _statement_sort_key(date_expr, str(-(2**63)))

    def packed(self, columns: Sequence[str]) -> Column:
        """Pack ``columns`` into one array per statement, with NaN for missing values."""
        return pack_columns(self.statements, columns)

    def cells(self, columns: Sequence[str], *id_columns: str) -> DataFrame:
        """Unpivot to one row per statement and column, with ``id_columns``, column index ``slot`` and value ``x``."""
        long_df = unpivot(self.statements, columns, self.packed, id_columns)
        return long_df.withColumn("x", unpack_element("x"))
