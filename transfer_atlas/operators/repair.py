"""Repair labels, codes and names in the long indicator table using the territory lookup table."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    when,
)

from transfer_atlas.operators.annual import TERRITORY_KEY
from transfer_atlas.operators.skew import join_lookup
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import Programme


def plain_spelling(text: str) -> str:
    """Normalise text for matching: remove accents, lowercase and trim surrounding spaces."""
    chars = (
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    )
    return "".join(chars).lower().strip(" ")


def _normalise_spelling(column: Column | str) -> Column:
    """Apply ``plain_spelling`` once per distinct value in each Arrow batch.

    A UDF is needed because Spark has no built-in Unicode decomposition.
    """

    def normalise_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalised = pa.array(
            map(plain_spelling, encoded.dictionary.to_pylist()), pa.string()
        )
        return normalised.take(encoded.indices)

    return arrow_udf(normalise_batch, "string")(column)


def _canonicalise_label(column: str, labels: Iterable[str]) -> Column:
    normalised = _normalise_spelling(column)
    return coalesce(
        *(when(normalised == plain_spelling(label), label) for label in labels), column
    )


def repair_indicators(
    indicators: DataFrame, territories: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Repair all rows and add ``label_repaired``, ``code_repaired`` and ``name_repaired`` flags.

    Categories and indicators that match a programme label get its canonical spelling. A missing
    code is filled if exactly one name in ``territories`` matches. Rows with a known code get the
    territory's official name.
    """
    name_lookup = materialize(
        territories.select(*TERRITORY_KEY).toDF("territory_id", "official_name")
    )
    code_lookup = materialize(
        name_lookup.withColumn("plain_name", _normalise_spelling("official_name"))
        .groupBy("plain_name")
        .agg(when(count("*") == 1, F.max("territory_id")).alias("only_code"))
        .dropna()
    )
    # Join by name only where the code is missing, so this join never shuffles the other rows.
    is_code_missing = isnull("territory_id")
    missing_code_df = indicators.filter(is_code_missing).withColumn(
        "plain_name", _normalise_spelling("territory_name")
    )
    looked_up_df = materialize(
        join_lookup(missing_code_df, code_lookup, ["plain_name"], "left").drop(
            "plain_name"
        )
    )
    with_codes = indicators.filter(~is_code_missing).unionByName(
        looked_up_df, allowMissingColumns=True
    )
    with_codes = with_codes.withColumn(
        "territory_id", coalesce("territory_id", "only_code")
    )

    category = _canonicalise_label("category", [programme.category])
    indicator = _canonicalise_label("indicator", programme.labels.values())
    name = coalesce("official_name", "territory_name")
    labels_unchanged = category.eqNullSafe(col("category")) & indicator.eqNullSafe(
        col("indicator")
    )
    repair_flags = {
        "label_repaired": ~labels_unchanged,
        "code_repaired": isnotnull("only_code"),
        "name_repaired": ~name.eqNullSafe(col("territory_name")),
    }
    repaired_columns = {
        "category": category,
        "indicator": indicator,
        "territory_name": name,
    }
    with_names = join_lookup(
        with_codes, name_lookup, ["territory_id"], "left", hashed=True
    )
    return with_names.withColumns(repaired_columns | repair_flags).select(
        *indicators.columns, *repair_flags
    )
