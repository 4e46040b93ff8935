"""Protection of a table's own columns from the names that an operator uses for its work."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ = ("doc_id", "text", "n_chars")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that maps documents to documents see only `READ` columns under their names.

    All others go through it as `own_0`, `own_1`..., whatever they are called, and get their names back.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        names = {c: c if c in READ else f"own_{k}" for k, c in enumerate(docs.columns)}
        inside = operator(docs.toDF(*names.values()), *args, **kwargs)
        return inside.select(*[F.col(inner).alias(c) for c, inner in names.items()])

    return run
