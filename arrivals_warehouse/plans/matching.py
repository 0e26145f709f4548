"""Matching place names to port cities despite spelling, spacing and punctuation differences.

Names are normalised (upper case, `SAINT`/`FORT`/`MOUNT` abbreviations
expanded, punctuation and spaces removed). Equal normalised names match
directly. Names that still have no port then match ports within a few edits:
every name is expanded into the keys obtained by deleting up to that many
characters, both sides are joined on those keys, and each candidate pair is
verified with the Levenshtein distance. The join only meets names that share
a key, so no name is compared with every port.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import bounded_broadcast

# Abbreviations expanded before comparing names, as whole words.
ABBREVIATIONS = {"ST": "SAINT", "STE": "SAINTE", "FT": "FORT", "MT": "MOUNT", "PT": "PORT"}


def normalized(name: Column | str) -> Column:
    """Upper case, abbreviations expanded, then everything but letters and digits removed."""
    c = F.upper(F.col(name) if isinstance(name, str) else name)
    c = F.regexp_replace(c, r"[^A-Z0-9]+", " ")
    for short, full in ABBREVIATIONS.items():
        c = F.regexp_replace(c, rf"(^| ){short}( |$)", rf"$1{full}$2")
    return F.regexp_replace(c, " ", "")


def _deletion_keys(df: DataFrame, key: str, deletions: int) -> DataFrame:
    """Each row repeated under its key and every key with up to `deletions` characters deleted."""
    df = df.withColumn("variant", F.col(key))
    for _ in range(deletions):
        df = _one_deletion(df, "variant").distinct()
    return df


def _one_deletion(df: DataFrame, key: str) -> DataFrame:
    n = F.length(key)
    positions = F.sequence(F.lit(0), n)
    return df.withColumn("pos", F.explode(positions)).withColumn(
        key,
        F.when(F.col("pos") == 0, F.col(key)).otherwise(
            F.concat(F.expr(f"substring({key}, 1, pos - 1)"), F.expr(f"substring({key}, pos + 1)"))
        ),
    ).drop("pos")


def match_places(names: DataFrame, ports: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs each `(source, name)` with the ports whose city is closest in normalised spelling.

    Returns `(source, name, city_code, port_city, state_code, method, distance)`,
    where method is `exact` (same text ignoring case), `normalized` or `edit`.
    Only the best distance per name is kept; names with no port within
    ``max_distance`` edits are left out. ``max_distance`` is 0, 1 or 2.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError(f"max_distance must be 0, 1 or 2, not {max_distance}")
    p = ports.select(
        F.col("code").alias("city_code"), F.col("city").alias("port_city"), "state_code",
        normalized("city").alias("port_key"),
    ).where(F.length("port_key") > 0)
    n = names.select("source", "name", normalized("name").alias("key")).where(F.length("key") > 0).distinct()
    exact = n.join(bounded_broadcast(p), n["key"] == p["port_key"]).select(
        "source", "name", "city_code", "port_city", "state_code",
        F.when(F.upper("name") == F.upper("port_city"), F.lit("exact")).otherwise(F.lit("normalized")).alias("method"),
        F.lit(0).alias("distance"),
    )
    if max_distance < 1:
        return exact
    unmatched = n.join(exact.select("source", "name").distinct(), ["source", "name"], "left_anti")
    left = _deletion_keys(unmatched, "key", max_distance).select("source", "name", "key", "variant")
    right = _deletion_keys(p, "port_key", max_distance).select("city_code", "port_city", "state_code", "port_key", "variant")
    candidates = left.join(bounded_broadcast(right), "variant").select(
        "source", "name", "city_code", "port_city", "state_code", "key", "port_key"
    ).distinct()
    scored = candidates.withColumn("distance", F.levenshtein("key", "port_key")).where(
        F.col("distance") <= max_distance
    )
    best = scored.groupBy("source", "name").agg(F.min("distance").alias("best"))
    edit = scored.join(best, ["source", "name"]).where(F.col("distance") == F.col("best")).select(
        "source", "name", "city_code", "port_city", "state_code", F.lit("edit").alias("method"),
        F.col("distance").cast("int").alias("distance"),
    )
    return exact.unionByName(edit)


def place_names(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Distinct municipalities of all US airports and landing places, and US temperature cities."""
    from .places import TEMPERATURE_COUNTRY

    a = airports.where((F.lower("iso_country") == "us") & F.col("municipality").isNotNull()).select(F.lit("airport").alias("source"), F.col("municipality").alias("name"))
    t = temperatures.where(F.col("country") == TEMPERATURE_COUNTRY).select(
        F.lit("temperature").alias("source"), F.col("city").alias("name")
    )
    return a.unionByName(t).distinct()
