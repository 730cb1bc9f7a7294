"""Find the longest matching rule for each URL in a rule set of any size.

Two lookup joins avoid comparing each URL with every rule. The first joins on the host and its parent domains to get
the lengths of their rule paths. The second joins on the URL's path prefixes of those lengths. Both joins are
broadcast for small rule sets, and salted on hot domains for blocklists with millions of rules.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower
from tidemark.llm.urls import extract_host, extract_path
from tidemark.operators.skew import salted_lookup_join

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"expected {ALLOW!r} or {BLOCK!r} and a host in lower case"
            )

    @property
    def name(self) -> str:
        """Host and path, as in ``example.com/en/``."""
        return self.host + self.path


def create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert rules to a DataFrame with the columns ``verdict``, ``host`` and ``path``."""
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(rule) for rule in rules], schema)
    )


def with_best_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate rows and add the ``rule`` matching each ``url``: a struct of ``name`` and ``verdict``, or null.

    The longest name takes precedence, and allow wins ties. A rule's host and verdict are case-insensitive, and a null
    path defaults to ``/``. Rules without a host, or with a verdict other than allow or block, are ignored.
    """
    valid_rules = _normalize_rules(rules)
    max_depth = valid_rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1
    path_lengths = valid_rules.groupBy("site").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    verdicts = valid_rules.groupBy("site", "prefix").agg(
        F.min("verdict").alias("verdict")
    )

    url, path = F.col("url"), F.col("path")
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left(path, length))
    )
    parsed_urls = df.select(
        F.struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    domain_matches = salted_lookup_join(
        parsed_urls.withColumn("site", F.explode(domains)), path_lengths, ["site"]
    )
    candidates = domain_matches.select(
        "row", "site", F.explode_outer(prefixes).alias("prefix")
    )

    name = F.concat("site", "prefix").alias("name")
    precedence = F.when(
        F.col("verdict").isNotNull(), F.struct(-F.length(name), "verdict", name)
    )
    best_rule = F.min_by(F.struct(name, "verdict"), precedence).alias("rule")
    return (
        salted_lookup_join(candidates, verdicts, ["site", "prefix"])
        .groupBy("row")
        .agg(best_rule)
        .select("row.*", "rule")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    site = ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit("/"))
    verdict = F.lower("verdict")
    valid_rules = rules.filter((site != "") & verdict.isin(ALLOW, BLOCK))
    return valid_rules.select(
        site.alias("site"), prefix.alias("prefix"), verdict.alias("verdict")
    )
