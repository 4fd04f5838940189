"""Skew-aware many-to-one joins against a lookup table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
)

from gaugeline.operators.sampling import key_hash, find_skewed_keys


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner or left join facts to a lookup table, salting skewed keys across several tasks.

    The salt is hashed from the `spread_by` columns (default: all fact columns). Only lookup rows
    for skewed keys are replicated, once per salt value. Spark decides from the lookup table's
    measured size whether to broadcast it instead.
    """
    skewed_keys = find_skewed_keys(facts_df, key)
    if not skewed_keys:
        return facts_df.join(lookup_df, list(key), how)
    salt_counts_json = json.dumps(
        [{"_hash": k.hash, "_salts": k.pieces} for k in skewed_keys]
    )
    salt_counts = inline(
        from_json(lit(salt_counts_json), "array<struct<_hash: bigint, _salts: int>>")
    )
    salt_counts_df = broadcast(
        facts_df.sparkSession.range(0, 1, 1, 1).select(salt_counts)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(salt_counts_df, key_hash(key) == col("_hash"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_facts_df = add_salt(
        facts_df, pmod(F.hash(*(spread_by or facts_df.columns)), num_salts)
    )
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts_df.join(replicated_lookup_df, [*key, "_salt"], how).drop(
        "_salt"
    )
