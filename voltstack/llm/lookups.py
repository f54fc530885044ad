"""Join a table of facts about keys to rows, also when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.llm.storage import written

# A key is frequent if it holds more than this part of all rows, so there are fewer than 1,000 such keys.
FREQUENT_PART = 1000


def with_facts(df: DataFrame, facts: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``df`` with ``facts``, which has at most one row for each value of ``key``.

    The facts of frequent keys, fewer than a thousand rows, are sent to all tasks, so the rows of
    such a key stay where they are. Only the other rows are shuffled. ``df`` is read several times:
    pass a stored table. In a left join, rows with a null key get null facts.
    """
    least = max(FREQUENT_PART, df.count() // FREQUENT_PART)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    frequent = [row[0] for row in counts.where(F.col("rows") > least).select(key).collect()]
    if not frequent:
        return df.join(facts, key, how)
    often = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    facts = written(facts, "facts")
    return df.where(~often).join(facts.where(~often), key, how).unionByName(
        df.where(often).join(F.broadcast(facts.where(often)), key, how)
    )
