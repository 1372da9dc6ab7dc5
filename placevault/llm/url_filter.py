"""URL filtering that scales to large sets of allow and block rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to this
inverted index on their tokens, so regular expressions are evaluated only for candidate rules.

A rule is a host and a path prefix, such as ``example.org/es/``. It matches that host and all its
subdomains; without a ``/`` it matches any path. ``*`` matches any characters within the host or
within the path. Host matching ignores ASCII case; path matching is case-sensitive.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from placevault.llm.frames import materialize
from placevault.operators.joins import lookup_join
from placevault.operators.schema import unused_column_names

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token next to a wildcard or at the end of a path prefix may be only part of a URL's token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. It is the index key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` and add ``host``, ``path``, the best ``rule`` and its ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict`` (``allow`` or ``block``); rows with a null
    are ignored. Precedence goes to rules without wildcards, then the longest rule, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, including any port, and
    the path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    target_col, best_match_col = unused_column_names(pages, "target", "winner")
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    parsed_df = pages.withColumns({"host": host, "path": path})
    parsed_df = parsed_df.withColumn(target_col, concat("host", "path"))

    url_tokens = array_union(
        regexp_extract_all(target_col, lit(_TOKEN_PATTERN), 0),
        array(lit(_CATCH_ALL_TOKEN)),
    )
    tokens_df = materialize(parsed_df.select(target_col).distinct()).withColumn(
        "token", explode(url_tokens)
    )
    index_df = materialize(index_rules(rules, tokens_df))
    candidates_df = lookup_join(
        tokens_df, index_df, ["token"], "inner", split_by=[target_col]
    )
    matches_df = candidates_df.filter(regexp_like(target_col, col("regex")))
    best_matches_df = materialize(
        matches_df.groupBy(target_col).agg(F.max("precedence").alias(best_match_col))
    )

    joined_df = lookup_join(parsed_df, best_matches_df, [target_col])
    verdict = coalesce(col(best_match_col)["verdict"], lit(default))
    return joined_df.withColumns(
        {"rule": col(best_match_col)["rule"], "verdict": verdict}
    ).drop(target_col, best_match_col)


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule's ``regex`` and ``precedence`` by its rarest ``token`` in ``tokens``."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    precedence = struct(
        (~col("rule").contains("*")).alias("is_literal"),
        length("rule").alias("length"),
        (col("verdict") == "block").alias("blocks"),
        "rule",
        "verdict",
    )
    normalised_rule = concat(host, when(path == "", "/").otherwise(path))
    whole_tokens = regexp_extract_all(normalised_rule, lit(_WHOLE_TOKEN_PATTERN), 0)
    rule_tokens_df = rules.dropna(subset=["rule", "verdict"]).select(
        regex.alias("regex"),
        precedence.alias("precedence"),
        explode_outer(whole_tokens).alias("token"),
    )
    token_counts_df = lookup_join(
        rule_tokens_df, tokens.groupBy("token").count(), ["token"], split_by=["regex"]
    )
    rarest_token = min_by(
        "token", struct(coalesce("count", lit(0)), -length("token"), "token")
    )
    token = coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token")
    return token_counts_df.groupBy("regex", "precedence").agg(token)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))
