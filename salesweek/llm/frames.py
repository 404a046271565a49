"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.session import shared_dir

#: Rows that may be broadcast: at under 100 bytes each, about 100 MB.
BROADCAST_ROWS = 1_000_000
_SQL_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.float64(): "double",
              pa.string(): "string", pa.binary(): "binary"}


def map_batches(rows: DataFrame, build: Callable[[], Callable[[dict[str, list]], Mapping[str, Sequence]]],
                schema: pa.Schema, most: int | None = None, at_end: bool = False) -> DataFrame:
    """Turn Arrow batches of ``rows``, cut into pieces of ``most`` rows if given, into rows of ``schema``.

    ``build`` runs once per task and returns the function from a batch's columns to new columns,
    so models and vocabularies are loaded once and counters can run over a whole partition. With
    ``at_end`` the function is called once more with no columns, to return what it has held back.
    """

    def run(batches):
        work = build()
        for batch in batches:
            for at in range(0, batch.num_rows, most or max(1, batch.num_rows)):
                piece = batch.slice(at, most)
                yield pa.RecordBatch.from_pydict(dict(work(piece.to_pydict())), schema=schema)
        if at_end:
            yield pa.RecordBatch.from_pydict(dict(work({})), schema=schema)

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {_SQL_TYPES[f.type]}" for f in schema))


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, where no lost executor takes them along."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spare_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(names: Sequence[str]) -> list[str]:
    """Column names as Spark reads them whole, dots included."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def small_or_plain(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``most`` rows, else left to the planner."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def spread_join(rows: DataFrame, table: DataFrame, key: str, by: Column, salts: int = 4) -> DataFrame:
    """Inner join on ``key``, unique in ``table``, when one key may hold a large share of ``rows``.

    Each key is dealt to ``salts`` tasks by the hash of ``by``. The added salt also makes Spark
    shuffle both sides afresh, so that adaptive execution can split what is still too large.
    """
    salt = spare_name(rows, "salt")
    return rows.withColumn(salt, F.pmod(F.hash(by), F.lit(salts))).join(
        table.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), [key, salt]).drop(salt)
