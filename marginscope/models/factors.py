"""Feature pipeline that one-hot encodes categorical columns, with one coefficient per level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)

from marginscope.functions.sqltext import name


def build_factor_pipeline(
    estimator: Estimator,
    categorical_cols: Sequence[str],
    numeric_exprs: Sequence[str] = (),
) -> Pipeline:
    """Build a pipeline that assembles categorical and numeric features for ``estimator``.

    ``categorical_cols`` are one-hot encoded, and ``numeric_exprs`` are SQL expressions.
    Null is treated as its own category. Categories unseen during training have no effect.
    """
    label_cols, index_cols, one_hot_cols = (
        [f"_{step}_{i}" for i in range(len(categorical_cols))]
        for step in ("label", "index", "flags")
    )
    term_exprs = {f"_term_{i}": expr for i, expr in enumerate(numeric_exprs)}
    label_exprs = {
        new: f"nvl('=' || string({name(old)}), 'null')"
        for new, old in zip(label_cols, categorical_cols)
    }
    derived_sql = ", ".join(
        f"{expr} AS {column}" for column, expr in (term_exprs | label_exprs).items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {derived_sql} FROM __THIS__"),
            StringIndexer(
                inputCols=label_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*term_exprs, *one_hot_cols], outputCol="features"
            ),
            estimator,
        ]
    )
