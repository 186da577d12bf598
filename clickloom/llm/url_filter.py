"""URL filtering with allow and block rules on host and path, for rule lists of any size.

Reversing a host's labels makes each of its parent domains a prefix. One prefix join (see
``prefix_join``) finds each page's domains that have rules; a second finds the longest matching rule
path under each domain. A skewed host, with most of the pages or rules, is spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import union_by_name
from clickloom.llm.corpus import stored, text_or_empty
from clickloom.llm.expressions import ascii_lower
from clickloom.llm.prefix_join import join_matching_prefixes

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path). Prefer files for long lists."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rules_array.cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the applied ``rule`` and the ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence; ties
    go to the longer host, then to block. If none matches, ``rule`` is null and ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path. Rows are deduplicated by id and
    URL, treating a null id as a regular value. A null rule path is treated as empty and matches
    every path. Rules without a host or a valid verdict are ignored, as are rules that can never
    match. Other columns in either input are ignored, and either input may be empty.
    """
    if default not in VERDICTS:
        raise SettingsError(
            f"the default verdict must be allow or block, not {default}"
        )
    rules = stored(_normalize_rules(rules), "url-rules")
    url = text_or_empty("url")
    # Hosts and paths never contain "#", so the salt cannot affect matching.
    salt = F.concat(F.lit("#"), F.hex(F.xxhash64("page_id", "url")))

    urls = stored(
        pages.select("page_id", F.col("url").cast("string")).distinct(), "urls"
    )
    host_matches = join_matching_prefixes(
        urls.withColumn("key", F.concat(_reverse_host(extract_host(url)), salt)),
        rules.select(
            F.col("domain").alias("key"), F.col("domain").alias("entry")
        ).distinct(),
    )
    host_matches = stored(host_matches, "url-domains")

    page_domains = host_matches.select(
        "page_id", "url", F.explode("stack").alias("domain")
    )
    path_matches = join_matching_prefixes(
        page_domains.withColumn(
            "key", F.concat("domain", F.lit("?"), extract_path(url), salt)
        ),
        rules.select(F.concat("domain", F.lit("?"), "path").alias("key"), "entry"),
    )
    best_matches = path_matches.groupBy("page_id", "url").agg(
        F.max(F.array_max("stack")).alias("best")
    )
    return union_by_name(
        best_matches, host_matches.where(F.size("stack") == 0).drop("stack")
    ).select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_host(host: Column) -> Column:
    """Turn ``www.example.org`` into ``org.example.www.``; the last dot prevents partial matches."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence valid rule for each reversed ``domain`` and ``path``."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    verdict = text_or_empty("verdict")
    rule = F.concat(host, path)
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
    is_valid = (
        verdict.isin(*VERDICTS)
        & (host != "")
        & ~host.rlike("[/?#]")
        & ~path.rlike("[?#]")
    )
    return (
        rules.where(is_valid)
        .groupBy(_reverse_host(host).alias("domain"), path.alias("path"))
        .agg(F.max(entry).alias("entry"))
    )
