"""What the operators' Python code shares: exact ids, and one cache a worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_cache: dict[str, Any] = {}


def worker_cache(name: str, make: Callable[[], Any]) -> Any:
    """The cache ``name`` of this Python worker, made on first use.

    Workers live on between tasks, so later tasks find it filled. A worker keeps one at a
    time: when it turns to another operator, the old one makes room.
    """
    if name not in _cache:
        _cache.clear()
        _cache[name] = make()
    return _cache[name]


def map_documents(docs: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``docs.mapInPandas`` with every ``doc_id`` as text inside ``function``.

    pandas turns whole numbers beside NULL into floats, which would round large ids.
    """
    found = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(function, schema.replace("doc_id bigint", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))
