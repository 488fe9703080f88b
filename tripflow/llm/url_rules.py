"""URL filtering: allow or block pages by host and path rules, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import (
    ascii_lower,
    pack_passthrough_columns,
    let,
    text_or_empty,
    url_host,
    url_path,
)
from tripflow.operators.frames import create_literal_df
from tripflow.operators.lookups import is_small
from tripflow.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_ADDED_COLUMNS = ("host", "path", "rule", "verdict")
_PREFIX_BYTES = 4
_NUM_SALTS = 256
_MAX_HOT_PREFIXES = 10_000


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`apply_url_rules` from a short list of ``(verdict, host, path)``."""
    return create_literal_df(
        spark, rules, {"verdict": "string", "host": "string", "path": "string"}
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    id_col: str = "page_id",
    broadcast_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the resulting ``verdict``.

    ``rules_df`` has the columns ``verdict``, ``host`` and ``path``, and may be of any size. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the
    longer host, then to ``block``. A rule without a path matches every path; one without a host or verdict is ignored.

    Each URL is expanded into candidate pairs of host suffix and path prefix. Candidates are equi-joined to the rules
    on the first four bytes of their SHA-256 and verified against the full digest. Only suffix and prefix lengths
    that occur in the rules are generated, so even a very long URL is matched exactly with few candidates.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Each input row is returned once, even if its id is null or duplicated, and empty input
    gives empty output. Existing columns with the same names as the added ones are overwritten.
    """
    compiled_df = materialize(_compile_rules(rules_df), "url_rules")
    rule_shapes = sorted(
        compiled_df.select("labels", "path_length").distinct().collect()
    )
    # Salt the join key to spread the rows of a very frequent URL across partitions.
    join_keys = ["host", "path", "salt"]
    parsed_df = pages_df.select(
        pack_passthrough_columns(pages_df, _ADDED_COLUMNS),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        F.pmod(F.hash(id_col), F.lit(_NUM_SALTS)).alias("salt"),
    )
    candidates_df = parsed_df.select(
        *join_keys,
        F.explode(
            _hash_url_expressions(F.col("host"), F.col("path"), rule_shapes)
        ).alias("digest"),
    ).withColumn("prefix", F.substring("digest", 1, _PREFIX_BYTES))
    can_broadcast = is_small(compiled_df, broadcast_bytes)
    joined_df = (
        candidates_df.join(F.broadcast(compiled_df), "prefix")
        if can_broadcast
        else _skew_join_rules(candidates_df, compiled_df)
    )
    precedence = F.struct(F.length("rule").alias("length"), "labels", "verdict", "rule")
    best_matches_df = (
        joined_df.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(join_keys)
        .agg(F.max(precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return parsed_df.join(best_matches_df, join_keys, "left").select(
        "row.*", "host", "path", "best.rule", verdict
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. ``?`` is a safe delimiter because a URL host cannot contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = text_or_empty("path")
    verdict = F.col("verdict")
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit(f"A rule must {ALLOW} or {BLOCK}, not "), verdict)
    )
    return (
        rules_df.filter((F.col("host") != "") & verdict.isNotNull())
        .select(
            F.concat(host, path).alias("rule"),
            F.when(verdict.isin(ALLOW, BLOCK), verdict)
            .otherwise(invalid_verdict_error)
            .alias("verdict"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            _hash_host_path(host, path).alias("rule_digest"),
            F.substring(_hash_host_path(host, path), 1, _PREFIX_BYTES).alias("prefix"),
        )
        .distinct()
    )


def _hash_url_expressions(
    host: Column, path: Column, rule_shapes: list[tuple[int, int]]
) -> Column:
    """Hash the URL's host suffix and path prefix for each applicable (label count, path length) in ``rule_shapes``."""
    shapes_json = ",".join(
        f"[{label_count},{path_length}]" for label_count, path_length in rule_shapes
    )
    shapes = F.from_json(F.lit(f"[{shapes_json}]"), "array<array<int>>")

    def hash_candidates(labels: Column) -> Column:
        def hash_candidate(shape: Column) -> Column:
            host_suffix = F.array_join(F.slice(labels, -shape[0], shape[0]), ".")
            return _hash_host_path(host_suffix, F.substr(path, F.lit(1), shape[1]))

        valid_shapes = F.filter(
            shapes,
            lambda shape: (shape[0] <= F.size(labels)) & (shape[1] <= F.length(path)),
        )
        return F.transform(valid_shapes, hash_candidate)

    return let(F.split(host, r"\."), hash_candidates)


def _skew_join_rules(candidates_df: DataFrame, compiled_df: DataFrame) -> DataFrame:
    """Join candidates to rules, using a broadcast join for hot keys such as ``com/`` and a shuffle join otherwise."""
    top_prefixes_df = (
        candidates_df.groupBy("prefix")
        .count()
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_PREFIXES)
    )
    hot_prefixes_df = F.broadcast(
        materialize(top_prefixes_df.select("prefix"), "hot_prefixes")
    )
    hot_rules_df = F.broadcast(compiled_df.join(hot_prefixes_df, "prefix", "left_semi"))
    cold_matches_df = candidates_df.join(hot_prefixes_df, "prefix", "left_anti").join(
        compiled_df, "prefix"
    )
    return candidates_df.join(hot_rules_df, "prefix").unionByName(cold_matches_df)
