"""Allow or block URLs using rules indexed by their rarest literal token.

A *token* is a maximal sequence of ASCII letters and digits. Each rule is compiled to a regex and a set of tokens that
any matching URL must contain, then indexed by the token found in the fewest URLs. Joining on token yields a few
candidate rules per URL, and only their regexes are evaluated, so rule tables can scale to millions of rows.

Rule tables from ``compile_site_rules`` and ``compile_pattern_rules`` can be combined with ``unionByName``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.llm.frames import pack, unpack
from sessionweave.operators.joins import lookup_join
from sessionweave.scratch import materialize

# Filter-list patterns for gambling, pills, adult, spam and advertising sites and for pages without content.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^pills^",
    "^viagra^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^spam^",
    "||ads-",
    "||ads.",
    "/wp-login.php^",
    "/wp-admin/",
    "/cart/*checkout",
    "^replytocom=",
    ".exe|",
    "@@^adult-education^",
    "@@^anti-spam^",
)

_TOKEN = "[a-z0-9]++"
_WILDCARD_TOKEN = ""
_HOST_LABEL_ANCHOR = r"\A(?:[^/?#]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile ``verdict``, ``host`` and ``path`` rows into rules, each named by its concatenated host and path.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest rule takes
    precedence, and site rules outrank pattern rules. A null path is treated as empty; rows with a null host or verdict
    are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    return sites.dropna(subset=["verdict", "host"]).select(
        F.lit("site").alias("kind"),
        F.concat(host, path).alias("rule"),
        "verdict",
        (F.length(host) + F.length(path)).alias("priority"),
        F.concat(
            F.lit(_HOST_LABEL_ANCHOR),
            _escape_regex(host),
            F.lit("(?![^/?#])"),
            _escape_regex(path),
        ).alias("regex"),
        _tokens(F.concat_ws("/", host, path), f"(?s){_TOKEN}(?=.)").alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile a ``pattern`` column in filter-list syntax into rules, dropping null and empty patterns.

    A pattern blocks a URL if it matches anywhere after the ``://``, ignoring ASCII case. ``*`` matches any text, and
    ``^`` matches the start, the end or one non-alphanumeric character. A leading ``||`` anchors the pattern to the
    start of a host label, and a trailing ``|`` to the end of the URL. A leading ``@@`` marks an exception, which
    allows URLs that other patterns block.
    """
    pattern = F.col("pattern")
    is_exception = pattern.startswith("@@")
    filter_text = F.regexp_replace(pattern, r"\A@@", "")
    body = _escape_regex(F.regexp_replace(filter_text, r"\A\|\||\|\z", ""), but="*^")
    regex = F.concat(
        F.lit("(?is)"),
        F.when(filter_text.startswith("||"), _HOST_LABEL_ANCHOR).otherwise(""),
        F.replace(F.regexp_replace(body, r"\*+", ".*"), F.lit("^"), F.lit(_SEPARATOR)),
        F.when(filter_text.endswith("|"), r"\z").otherwise(""),
    )
    return patterns.filter(pattern != "").select(
        F.lit("pattern").alias("kind"),
        pattern.alias("rule"),
        F.when(is_exception, "allow").otherwise("block").alias("verdict"),
        F.when(is_exception, -1).otherwise(-2).alias("priority"),
        regex.alias("regex"),
        _tokens(filter_text, f"(?<=[^a-z0-9*]){_TOKEN}(?=[^*])").alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``rule_kind``, and the ``verdict``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, converted to ASCII lowercase. If
    no rule matches, the verdict is ``default``. Priority ties go to blocking rules, then to the greatest rule name.

    All input rows are returned, and each distinct URL is evaluated once. A null URL or one without ``://`` gets an
    empty host and path. Input columns with the same names as the added columns are overwritten.
    """
    host = _ascii_lower(_extract_url_part("://([^/?#]*)"))
    packed = pack(
        pages,
        host=host,
        path=_extract_url_part("://[^/?#]*([^?#]*)"),
        address=F.concat(host, _extract_url_part("(?s)://[^/?#]*(.*)")),
    )
    addresses = materialize(packed.select("address").distinct(), "addresses")
    best_matches = (
        find_candidate_rules(addresses, rules)
        .filter(F.regexp_like("address", F.col("regex")))
        .groupBy("address")
        .agg(F.max(F.struct("priority", "verdict", "rule", "kind")).alias("winner"))
    )
    return unpack(
        lookup_join(packed, best_matches, ["address"], "left", salted=True),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        rule_kind=F.col("winner.kind"),
        verdict=F.coalesce(F.col("winner.verdict"), F.lit(default)),
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed by any of its tokens.

    A rule with no complete token, such as a bare ``casino``, is a candidate for every address. Prefer ``^casino^``.
    """
    tokens = F.array_append(
        F.array_distinct(_tokens(F.col("address"), _TOKEN)), _WILDCARD_TOKEN
    )
    postings = addresses.select("address", F.explode(tokens).alias("token"))
    return lookup_join(
        postings,
        materialize(_index(rules, postings), "url-rules"),
        ["token"],
        salted=True,
    )


def _index(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each rule with its least frequent ``token`` in the postings, breaking ties by longest token."""
    rule_tokens = (
        rules.withColumn("token", F.explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _WILDCARD_TOKEN})
    )
    sort_key = F.struct(
        F.coalesce(F.col("count"), F.lit(0)), -F.length("token"), "token"
    )
    with_counts = lookup_join(
        rule_tokens, postings.groupBy("token").count(), ["token"], "left"
    )
    return with_counts.groupBy("kind", "rule", "verdict", "priority", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _extract_url_part(pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), pattern, 1)


def _tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column, but: str = "") -> Column:
    special_chars = "".join(
        f"\\{char}" for char in string.punctuation if char not in but
    )
    return F.regexp_replace(text, f"[{special_chars}]", r"\\$0")
