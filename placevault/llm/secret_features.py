"""Regex patterns for candidate credentials and feature extraction for the secret classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, regexp_extract_all

from placevault.functions.binding import literal

# Published prefixes of common vendor keys, JSON Web Tokens and PEM blocks.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp- eyJ -----BEGIN"
).split()
# Keywords that indicate a credential, a harmless value, or a placeholder.
SECRET_WORDS = (
    "password passwd pwd secret token key apikey auth bearer credential".split()
)
HARMLESS_WORDS = (
    "commit sha sha1 sha256 md5 hash checksum digest etag id uuid version".split()
)
PLACEHOLDER_WORDS = (
    "example sample dummy placeholder changeme your xxxx redacted".split()
)
# Path keywords that indicate files with dummy values and files with real configuration.
TEST_PATH_WORDS = "test example sample fixture mock docs readme".split()
SETTINGS_PATH_WORDS = "env config settings credentials secrets yaml properties".split()

_KEY_CHARACTER = "[A-Za-z0-9_+/-]"
_PEM_BOUNDARY = "[A-Z ]{0,20}PRIVATE KEY-----"
_PRIVATE_KEY = (
    rf"-----BEGIN {_PEM_BOUNDARY}[A-Za-z0-9+/=\s\\]++-----END {_PEM_BOUNDARY}"
)
_ASSIGNED_VALUE = r"""(?<=[=:] {0,2}["']?)(?!//)[^\s"'=,;]{8,}+={0,2}"""
_PLAIN_WORD = f"[A-Za-z][a-z]*+(?!{_KEY_CHARACTER})"
_PADDING = r"""(?:={1,2}(?=$|[\s,;]|["'](?!\w)))?"""
_LONG_TOKEN = (
    rf"(?!{_PLAIN_WORD}){_KEY_CHARACTER}{{16,}}+(?:\.{_KEY_CHARACTER}{{16,}}+){{0,2}}"
    + _PADDING
)
# The two leading lookarounds quickly reject most positions in ordinary prose.
_CANDIDATE_BY_SHAPE = rf"(?<!{_KEY_CHARACTER})(?=\S{{8}})(?:{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
_SECRET_WORD = f"(?i:(?:{'|'.join(SECRET_WORDS)})s?)"
_SECRET_WORD_LAST_LETTER = (
    f"(?i:[{''.join(sorted({word[-1] for word in SECRET_WORDS}))}s])"
)
_SEPARATOR = r"""(?:["']?\s*+(?:=>|[=:]++)\s*+|\s++)["']?"""
_VALUE_CHARACTER = r"""[^\s"'=,;]"""
# A keyword match must not consume a key that matches by shape on its own, as in ``key (AKIA...)``.
_CONTAINS_KEY = rf"{_VALUE_CHARACTER}+?{_CANDIDATE_BY_SHAPE}|{_CANDIDATE_BY_SHAPE}[.:?)\]]*+(?!{_VALUE_CHARACTER})"
# The previous match may have consumed the separator's first character, as in ``db: password=...``.
_BY_KEYWORD = (
    rf"""((?=[\s"'=:])(?<={_SECRET_WORD_LAST_LETTER})(?<={_SECRET_WORD}){_SEPARATOR}"""
    rf"""|\G(?<={_SECRET_WORD}[=:])\s*+["']?)"""
    rf"(?:(?!{_CONTAINS_KEY}){_VALUE_CHARACTER}++{_PADDING}|{_CANDIDATE_BY_SHAPE})"
)
# Matches a candidate value. For keyword matches, group 1 captures the separator before the value.
CANDIDATE_PATTERN = f"{_CANDIDATE_BY_SHAPE}|{_BY_KEYWORD}"

_SHORTEST_WORD, _LONGEST_WORD = 3, 10


def get_frequent_words(docs: DataFrame, n_words: int = 2000) -> list[str]:
    """Return the most frequent short a-z words, for use as a corpus-specific dictionary."""
    word_pattern = rf"(?<!\S)[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?!\S)"
    words_df = docs.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    top_words_df = (
        words_df.groupBy("word").count().orderBy(desc("count"), "word").limit(n_words)
    )
    return [row.word for row in top_words_df.collect()]


def features_sql(finding: str, dictionary: Sequence[str]) -> str:
    """Build the feature array SQL for a struct of ``value``, ``before``, ``after`` and ``path``."""
    value = f"{finding}.value"
    before, after, path = (
        f"lower({finding}.{field})" for field in ("before", "after", "path")
    )

    def ratio_sql(count_sql: str) -> str:
        return f"{count_sql} / greatest(length({value}), 1)"

    def match_ratio_sql(pattern: str) -> str:
        return ratio_sql(f"regexp_count({value}, {literal(pattern)})")

    def matches_any_sql(text: str, words: Sequence[str], template: str = "{}") -> str:
        return f"{text} RLIKE {literal(template.format('(?:' + '|'.join(words) + ')'))}"

    features = {
        "length": f"length({value})",
        "digits": match_ratio_sql("[0-9]"),
        "capitals": match_ratio_sql("[A-Z]"),
        "hex digits": match_ratio_sql("[0-9a-fA-F]"),
        "marks": match_ratio_sql("[^A-Za-z0-9]"),
        "brackets": match_ratio_sql(r"[<>(){}\[\]]"),
        "changes of character class": match_ratio_sql(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "doubled characters": match_ratio_sql(r"(.)(?=\1)"),
        "dictionary coverage": ratio_sql(_dictionary_coverage_sql(value, dictionary)),
        "known prefix": matches_any_sql(value, KEY_PREFIXES, "^{}"),
        "placeholder": matches_any_sql(f"lower({value})", PLACEHOLDER_WORDS),
        "test path": matches_any_sql(path, TEST_PATH_WORDS),
        "settings path": matches_any_sql(path, SETTINGS_PATH_WORDS),
        "assigned": matches_any_sql(before, "=:", "{}[ \"']*$"),
        "secret word before": matches_any_sql(before, SECRET_WORDS, "{}s?[^a-z0-9]*$"),
        "harmless word before": matches_any_sql(
            before, HARMLESS_WORDS, "(?<![a-z]){}[^a-z0-9]*$"
        ),
        "placeholder word near": matches_any_sql(
            f"concat({before}, ' ', {after})", PLACEHOLDER_WORDS
        ),
    }
    return (
        "array("
        + ", ".join(f"CAST({expr} AS DOUBLE)" for expr in features.values())
        + ")"
    )


def _dictionary_coverage_sql(value: str, dictionary: Sequence[str]) -> str:
    """Build SQL that counts the characters covered by at least one dictionary word."""
    vocabulary = sorted(
        {*dictionary, *SECRET_WORDS, *HARMLESS_WORDS, *PLACEHOLDER_WORDS}
    )
    lookaheads_sql = (
        f"regexp_extract_all(lower({value}), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).')"
    )
    prefixes_sql = (
        f"transform(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> left(letters, n))"
    )
    longest_match_sql = (
        f"array_max(transform({prefixes_sql}, "
        f"word -> IF(word IN ({', '.join(map(literal, vocabulary))}), length(word), 0)))"
    )
    return f"""aggregate(
        transform({lookaheads_sql}, letters -> IF(length(letters) < {_SHORTEST_WORD}, 0, {longest_match_sql})),
        named_struct('covered', 0, 'reach', 0),
        (so_far, size) -> named_struct(
            'covered', so_far.covered + IF(greatest(so_far.reach, size) > 0, 1, 0),
            'reach', greatest(so_far.reach, size, 1) - 1),
        so_far -> so_far.covered)"""
