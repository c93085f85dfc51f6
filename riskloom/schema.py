"""Input table schemas and statement column roles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SPLITS = ("train", "test")
N_FOLDS = 5
FOLDS = tuple(range(N_FOLDS))
SEED = 42

# Maps a feature name's one-letter prefix to its family.
FEATURE_FAMILIES = {
    "p": "payment",
    "b": "balance",
    "d": "delinquency",
    "r": "risk",
    "s": "spend",
}

# Statement columns that hold category codes.
CATEGORICAL_FEATURES = tuple(
    "b_30 b_38 d_63 d_64 d_66 d_68 d_114 d_116 d_117 d_120 d_126".split()
)

# Statement columns that hold binary flags. They are treated as numeric in calculations.
BINARY_FEATURES = tuple(
    "b_31 b_32 d_86 d_87 d_93 d_94 d_96 d_127 "
    "r_2 r_4 r_15 r_19 r_21 r_22 r_23 r_24 r_25 r_28 s_6 s_18 s_20".split()
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _make_feature_names(family: str, first: int, last: int) -> tuple[str, ...]:
    return tuple(f"{family}_{number}" for number in range(first, last + 1))


FEATURES = (
    _make_feature_names("p", 2, 4)
    + _make_feature_names("b", 1, 40)
    + _make_feature_names("d", 39, 134)
    + _make_feature_names("r", 1, 28)
    + _make_feature_names("s", 3, 23)
)

_COUNT_FEATURES = (
    ("b_4", "d_39", "d_44", "r_3")
    + _make_feature_names("b", 16, 22)
    + _make_feature_names("d", 70, 99)
    + _make_feature_names("r", 8, 20)
    + _make_feature_names("s", 11, 15)
)


def _get_feature_type(name: str) -> str:
    if name in CATEGORICAL_FEATURES or name in BINARY_FEATURES:
        return "tinyint"
    return "smallint" if name in _COUNT_FEATURES else "float"


STATEMENT_COLUMNS = {
    "statement_id": "bigint",
    "customer_id": "string",
    "s_2": "date",
    **{name: _get_feature_type(name) for name in FEATURES},
}

TABLE_COLUMNS = {
    "train_statements": STATEMENT_COLUMNS,
    "test_statements": STATEMENT_COLUMNS,
    "train_labels": {"customer_id": "string", "target": "int"},
    "validation_scores": {
        "customer_id": "string",
        "algorithm": "string",
        "fold": "int",
        "prediction": "double",
    },
    "submission_lines": {
        "line_id": "bigint",
        "algorithm": "string",
        "fold": "int",
        "line_text": "string",
    },
    "tree_inputs": {"algorithm": "string", "feature": "string"},
    "tree_nodes": {
        "algorithm": "string",
        "fold": "int",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "yes_node": "int",
        "no_node": "int",
        "missing_node": "int",
        "leaf_value": "double",
    },
    "scorecard_bins": {
        "scorecard": "string",
        "feature": "string",
        "bin_no": "int",
        "lower_edge": "double",
        "upper_edge": "double",
        "levels": "array<int>",
        "woe": "double",
        "event_rate": "double",
    },
    "scorecard_weights": {
        "scorecard": "string",
        "fold": "int",
        "feature": "string",
        "coefficient": "double",
    },
    "permutation_reports": {
        "algorithm": "string",
        "fold": "int",
        "feature": "string",
        "permuted_score": "double",
        "score_diff": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def check_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing from ``df`` or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {data_type}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def check_split(split: str) -> str:
    """Validate that ``split`` is one of ``SPLITS``, and return it."""
    if split not in SPLITS:
        raise ValueError(
            f"unknown split {split!r}; expected one of {', '.join(SPLITS)}"
        )
    return split
