"""Rule-based URL allow/block filtering using only Spark built-in functions.

Each rule compiles to a regular expression and the literal tokens that a matching URL must contain.
An inverted index keys each rule by whichever of its tokens is rarest among the URLs. A URL is only
tested against the candidate rules for its tokens, so cost barely grows with the number of rules.

Rules are matched against a URL's address: its host, path and query concatenated. Rule tables have
the columns rule, kind, verdict, priority, regex and tokens, and can be unioned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.columns import pack_row, unpack_row
from wastetrail.operators.joins import is_broadcastable, join_lookup
from wastetrail.operators.ranking import first_per_key
from wastetrail.storage.scratch import Snapshot, snapshot

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# Skip tokens adjacent to a wildcard, since they may be only a substring of the URL's token.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
_SUBDOMAIN_PREFIX_PATTERN = r"\A(?:[^/?]*\.)?"
_HOST_END_PATTERN = r"(?![^/?])"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""
# Column order sets precedence among matching rules: the maximum struct wins.
_RULE_COLUMNS = ["priority", "verdict", "rule", "kind", "regex"]


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``host``, ``path`` and ``verdict`` columns into a rule table.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL's
    path; a null path is treated as empty. The longest rule wins, and site rules take precedence
    over pattern rules. Rules with no host or verdict are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    regex = F.concat(
        F.lit(_SUBDOMAIN_PREFIX_PATTERN),
        _escape_regex(host),
        F.lit(_HOST_END_PATTERN),
        _escape_regex(path),
    )
    glob = F.when(path == "", host).otherwise(F.concat(name, F.lit("*")))
    return _build_rule_table(
        rules.where(host != ""), name, "site", F.length(name), regex, glob
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``pattern`` and ``verdict`` columns into a rule table.

    A pattern can match anywhere in the address and is ASCII case-insensitive. ``*`` matches any
    characters, and ``^`` matches the start, the end, or one character that isn't an ASCII letter or
    digit. A leading ``||`` anchors the pattern to the start of the host or of one of its labels,
    and a trailing ``|`` anchors it to the end. Allow patterns are exceptions and take precedence
    over block patterns. Rules with no pattern or verdict are ignored.
    """
    pattern = F.col("pattern")
    start_anchor, body, end_anchor = (
        F.regexp_extract(pattern, r"(?s)\A(\|\||)(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    body_regex = F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"),
        F.when(start_anchor != "", _SUBDOMAIN_PREFIX_PATTERN).otherwise(""),
        F.replace(body_regex, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")),
        F.when(end_anchor != "", r"\z").otherwise(""),
    )
    prefix, suffix = (
        F.when(anchor == "", "*").otherwise("") for anchor in (start_anchor, end_anchor)
    )
    priority = F.when(F.col("verdict") == "allow", 0).otherwise(-1)
    glob = F.concat(prefix, body, suffix)
    return _build_rule_table(
        rules.where(body != ""), pattern, "pattern", priority, regex, glob
    )


def _build_rule_table(
    rules: DataFrame,
    name: Column,
    kind: str,
    priority: Column,
    regex: Column,
    glob: Column,
) -> DataFrame:
    """Build a rule table, taking tokens from ``glob``, the rule's text with ``*`` wildcards."""
    return rules.where(F.col("verdict").isNotNull()).select(
        name.alias("rule"),
        F.lit(kind).alias("kind"),
        "verdict",
        priority.alias("priority"),
        regex.alias("regex"),
        _extract_tokens(glob, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s host and path, and its best matching rule with that rule's kind and verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII lower-cased;
    the path continues to ``?`` or ``#``. Both are empty if the url is null or has no ``://``. If no
    rule matches, rule and kind are null and the verdict is ``default``. Priority ties go to block
    over allow, then to the rule that sorts last. All rows are preserved, including duplicates, and
    the new columns overwrite existing columns of the same name.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = pack_row(pages, host=_ascii_lower(host), path=path, query=query)
    parsed = parsed.withColumn("address", F.concat("host", "path", "query"))

    index = snapshot(index_by_rarest_token(rules, parsed))
    matched = (
        _match_by_broadcast(parsed, index)
        if is_broadcastable(index)
        else _match_by_salted_join(parsed, index)
    )
    return unpack_row(
        matched,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        kind=F.col("winner.kind"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def index_by_rarest_token(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each rule (the ``filed`` struct) by its ``token`` that occurs in the fewest addresses.

    Ties go to the longest token.
    """
    rule_tokens = rules.select(
        F.struct(*_RULE_COLUMNS).alias("filed"), F.explode_outer("tokens")
    )
    rule_tokens = rule_tokens.toDF("filed", "token").fillna(_CATCH_ALL_TOKEN, "token")
    address_tokens = addresses.select(
        F.explode(_extract_address_tokens("address")).alias("token")
    )
    matched_tokens = join_lookup(
        address_tokens, rule_tokens.select("token"), ["token"], "left_semi"
    )
    with_counts = join_lookup(
        rule_tokens, matched_tokens.groupBy("token").count(), ["token"]
    )
    return first_per_key(
        with_counts, ["filed"], ["count", -F.length("token"), "token"]
    ).drop("count")


def _match_by_broadcast(addresses: DataFrame, index: Snapshot) -> DataFrame:
    """Add ``winner`` without a shuffle by broadcasting the index as an array of hash buckets."""
    num_buckets = max(index.row_count, 1)

    def bucket_id(token: Column | str) -> Column:
        return F.pmod(F.hash(token), F.lit(num_buckets))

    def look_up_rules(token: Column) -> Column:
        return F.filter(
            F.col("slots")[bucket_id(token)], lambda entry: entry.token == token
        ).filed

    def find_best_match(address: Column) -> Column:
        candidates = F.flatten(
            F.transform(_extract_address_tokens(address), look_up_rules)
        )
        return F.array_max(
            F.filter(candidates, lambda rule: F.regexp_like(address, rule.regex))
        )

    entries = F.collect_list(F.when(F.isnotnull("token"), F.struct("token", "filed")))
    buckets = (
        addresses.sparkSession.range(num_buckets)
        .join(index.rows, F.col("id") == bucket_id("token"), "left")
        .groupBy("id")
        .agg(entries.alias("entries"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "entries"))).entries)
    )
    # Wrap the address in a single-element array so each column is referenced only once. Spark then
    # inlines the index into the expression instead of copying it into every row.
    best_match = F.transform(F.array("address"), find_best_match)[0]
    return addresses.withColumn("slots", buckets.scalar()).withColumn(
        "winner", best_match
    )


def _match_by_salted_join(addresses: DataFrame, index: Snapshot) -> DataFrame:
    """Add ``winner`` by joining an index of any size, salting skewed tokens and addresses."""
    address_tokens = addresses.select(
        "address", F.explode(_extract_address_tokens("address")).alias("token")
    )
    best_matches = (
        join_lookup(address_tokens, index, ["token"], "inner")
        .where(F.regexp_like("address", "filed.regex"))
        .groupBy("address")
        .agg(F.max("filed").alias("winner"))
    )
    return join_lookup(addresses, best_matches, ["address"])


def _extract_address_tokens(address: Column | str) -> Column:
    return F.array_append(_extract_tokens(address, _TOKEN_PATTERN), _CATCH_ALL_TOKEN)


def _extract_tokens(text: Column | str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
