"""Validating workflow parameter sets given as command-line text.

Each column is checked with built-in expressions, so a table of parameter
sets is validated in one pass:

* seed: integer part toward zero, must lie in 0..4294967295;
* split: null means 0.8, must satisfy 0 < split < 1;
* similarity: null means 'cosine'; compared without regard to case (white
  space kept) with the known measures, returned in lower case;
* flags: case-insensitive 1/true/t/yes/y/on or 0/false/f/no/n/off.

``valid`` is true when all pass; ``reason`` names the first failing column.
Invalid values come out null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.similarity import MEASURES

# Flag spellings accepted on the command line, as text.
TRUE_WORDS = ("1", "true", "t", "yes", "y", "on")
FALSE_WORDS = ("0", "false", "f", "no", "n", "off")
DEFAULT_SPLIT = 0.8
DEFAULT_SIMILARITY = "cosine"
SEED_MAX = 4294967295
FLAGS = ("user_based", "get_data", "process_data", "train_model")
CHECK_ORDER = ("seed", "split", "similarity") + FLAGS


def parse_flag(c: Column) -> Column:
    text = F.lower(c.cast("string"))
    return F.when(text.isin(*TRUE_WORDS), F.lit(True)).when(text.isin(*FALSE_WORDS), F.lit(False))


def parse_seed(c: Column) -> Column:
    """Integer part toward zero, or null when it falls outside 0..SEED_MAX."""
    value = c.cast("double")
    in_range = ~F.isnan(value) & (value > -1) & (value < SEED_MAX + 1)
    toward_zero = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    return F.when(in_range, toward_zero.cast("bigint"))


def parse_split(c: Column) -> Column:
    value = F.coalesce(c.cast("double"), F.lit(DEFAULT_SPLIT))
    return F.when(~F.isnan(value) & (value > 0) & (value < 1), value)


def parse_similarity(c: Column) -> Column:
    value = F.lower(F.coalesce(c.cast("string"), F.lit(DEFAULT_SIMILARITY)))
    return F.when(value.isin(*MEASURES), value)


def validate_settings(settings: DataFrame) -> DataFrame:
    parsed = settings.select(
        "setting_id",
        parse_seed(F.col("seed")).alias("seed"),
        parse_split(F.col("split")).alias("split"),
        parse_similarity(F.col("similarity")).alias("similarity"),
        *[parse_flag(F.col(flag)).alias(flag) for flag in FLAGS],
    )
    reason = F.lit(None).cast("string")
    for name in reversed(CHECK_ORDER):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return parsed.withColumn("reason", reason).select(
        "setting_id", "seed", "split", "similarity", *FLAGS, F.col("reason").isNull().alias("valid"), "reason"
    )


VALIDATE_RUN_SETTINGS_SQL = """
WITH p AS (
  SELECT setting_id,
         CASE WHEN isnan(seed) THEN NULL ELSE trunc(seed) END AS seed_t,
         coalesce(split, 0.8) AS split_v,
         lower(coalesce(similarity, 'cosine')) AS sim_v,
         lower(user_based) AS ub, lower(get_data) AS gd, lower(process_data) AS pd, lower(train_model) AS tm
  FROM run_settings),
v AS (
  SELECT setting_id,
         CASE WHEN seed_t >= 0 AND seed_t <= 4294967295 THEN CAST(seed_t AS BIGINT) END AS seed,
         CASE WHEN split_v > 0 AND split_v < 1 THEN split_v END AS split,
         CASE WHEN sim_v IN ('cosine', 'msd', 'pearson', 'pearson_baseline') THEN sim_v END AS similarity,
         CASE WHEN ub IN ('1','true','t','yes','y','on') THEN true WHEN ub IN ('0','false','f','no','n','off') THEN false END
           AS user_based,
         CASE WHEN gd IN ('1','true','t','yes','y','on') THEN true WHEN gd IN ('0','false','f','no','n','off') THEN false END
           AS get_data,
         CASE WHEN pd IN ('1','true','t','yes','y','on') THEN true WHEN pd IN ('0','false','f','no','n','off') THEN false END
           AS process_data,
         CASE WHEN tm IN ('1','true','t','yes','y','on') THEN true WHEN tm IN ('0','false','f','no','n','off') THEN false END
           AS train_model
  FROM p)
SELECT setting_id, seed, split, similarity, user_based, get_data, process_data, train_model,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN seed IS NULL THEN 'seed' WHEN split IS NULL THEN 'split'
                 WHEN similarity IS NULL THEN 'similarity' WHEN user_based IS NULL THEN 'user_based'
                 WHEN get_data IS NULL THEN 'get_data' WHEN process_data IS NULL THEN 'process_data'
                 WHEN train_model IS NULL THEN 'train_model' END AS reason
  FROM v)
"""
