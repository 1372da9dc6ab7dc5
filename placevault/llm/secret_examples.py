"""Synthetic labelled findings to bootstrap the secret scanner until reviewed data is available.

The secrets are random strings in published formats, so none is real. The negative examples are
typical false positives: hashes, ids, numbers, placeholders, and identifiers built from the corpus
vocabulary. All values are derived from hashes of the row id, so the output is deterministic.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from placevault.functions.binding import literal
from placevault.llm import secret_features as features

# In a template, <name> expands to one entry of the named list and <name 8 20> to 8 to 20 entries.
_FIELD_CHOICES = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "mark": "!#$%&*@",
    "joint": "_-/",
    "prefix": features.KEY_PREFIXES,
    "secret": features.SECRET_WORDS,
    "harmless": features.HARMLESS_WORDS,
    "placeholder": features.PLACEHOLDER_WORDS,
    "tests": features.TEST_PATH_WORDS,
    "settings": features.SETTINGS_PATH_WORDS,
    "is": ("=", " = ", ": ", ' = "', '="', "='", '": "', " "),
}

_PROSE_CONTEXTS = (
    "<word> <word> <word> ",
    "<word>. <Word> <word>, ",
    "<word>@<placeholder>.com ",
    "",
)
_SECRET_LABEL_CONTEXTS = ("<word> <secret><is>", "<word>_<secret><is>")
_HARMLESS_LABEL_CONTEXTS = ("<word> <harmless><is>", "<word>_<harmless><is>")
_OTHER_LABEL_CONTEXTS = ("<word> <word><is>",)
_NON_SECRET_CONTEXTS = (
    *_PROSE_CONTEXTS,
    *_HARMLESS_LABEL_CONTEXTS,
    *_OTHER_LABEL_CONTEXTS,
)
_TRAILING_CONTEXTS = (
    " <word> <word>",
    '" <word>',
    "\n<Word> <word>",
    " <word>@<placeholder>.com",
    "",
)
_TEST_PATHS = ("<tests>/<word>.py",)
_NON_TEST_PATHS = ("src/<word>.py", "<word>/<settings>", "<word>", "")
_PATHS = (*_NON_TEST_PATHS, *_TEST_PATHS)

_VENDOR_KEYS = (
    "AKIA<base32 16 16>",
    "ASIA<base32 16 16>",
    "<prefix><base62 24 48>",
    "xoxb-<digit 10 12>-<digit 10 12>-<base62 24 24>",
    "eyJ<base62 17 33>.eyJ<base62 30 90>.<base62 43 43>",
    "-----BEGIN PRIVATE KEY-----\n<base64 64 300>\n-----END PRIVATE KEY-----",
)
_RANDOM_VALUES = (
    "<hex 12 64>",
    "<HEX 12 64>",
    "<hex 12 40><mark 1 3>",
    "<HEX 12 40><mark 1 3>",
)
_RANDOM_VALUES += ("<base62 12 48>", "<base64 22 86>==")
_PASSWORDS = ("<Word><digit 2 4><mark>", "<word><mark><Word><digit 1 4>")
_IDS = (
    "<hex 32 64>",
    "<digit 13 24>",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
)
_IDENTIFIER_NAMES = (
    "<WORD 3 7>",
    "<WORD 3 7>",
    "<word><Word 3 5>",
    "<word><joint><word><joint><word><joint><word>",
    "<WORD>_<WORD>_<WORD 1 3>",
    "com/<word>/<digit 4 8>/<word>-<word>",
    "<word 2 3>",
    "<joint 16 60>",
)
_PLACEHOLDER_VALUES = (
    "<placeholder>_<secret>_<word>",
    "<PLACEHOLDER>_<SECRET>",
    "<placeholder 2 6>",
    "${<WORD>_<SECRET>}",
    "os.environ[",
    "self.<word>_<secret>",
    "get_<secret>(<word>)",
    "[<PLACEHOLDER>]",
    "<word 2 2>",
)
# Non-secret values that follow a secret keyword in ordinary prose and config files.
_PLAIN_VALUES = (
    "<word>",
    "<word>",
    "<Word>",
    "<WORD>",
    "<word>.",
    "<word>!",
    "<word>:",
    "<digit 1 4>",
)

# Each spec is (is_secret, value templates, preceding context templates, path templates).
_EXAMPLE_SPECS = (
    (True, _VENDOR_KEYS, (*_PROSE_CONTEXTS, *_OTHER_LABEL_CONTEXTS), _PATHS),
    (True, _VENDOR_KEYS, (*_SECRET_LABEL_CONTEXTS, *_HARMLESS_LABEL_CONTEXTS), _PATHS),
    (True, _RANDOM_VALUES, _SECRET_LABEL_CONTEXTS, _PATHS),
    (True, _RANDOM_VALUES, _SECRET_LABEL_CONTEXTS, _NON_TEST_PATHS),
    (True, _PASSWORDS, _SECRET_LABEL_CONTEXTS, _NON_TEST_PATHS),
    (False, _PASSWORDS, _SECRET_LABEL_CONTEXTS, _TEST_PATHS),
    (False, _RANDOM_VALUES, _HARMLESS_LABEL_CONTEXTS, _PATHS),
    (False, _IDS, _NON_SECRET_CONTEXTS, _PATHS),
    (False, _IDENTIFIER_NAMES, _NON_SECRET_CONTEXTS, _PATHS),
    (False, _PLACEHOLDER_VALUES, _SECRET_LABEL_CONTEXTS, _PATHS),
    (False, _PLAIN_VALUES, _SECRET_LABEL_CONTEXTS, _PATHS),
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_findings: int = 4000
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    choices = _FIELD_CHOICES | {"word": [*dictionary, *features.TEST_PATH_WORDS]}
    choices_sql = ", ".join(
        f"{literal(name)}, {_array_sql(entries)}" for name, entries in choices.items()
    )
    specs_sql = ", ".join(
        f"struct({is_secret}, {', '.join(map(_array_sql, templates))})"
        for is_secret, *templates in _EXAMPLE_SPECS
    )
    specs_df = spark.range(n_findings, numPartitions=2).selectExpr(
        "id",
        f"map({choices_sql}) AS choices",
        f"array({specs_sql})[CAST(id % {len(_EXAMPLE_SPECS)} AS INT)] AS kind",
    )
    column_templates = {
        "value": "kind.col2",
        "before": "kind.col3",
        "after": _array_sql(_TRAILING_CONTEXTS),
        "path": "kind.col4",
    }
    rendered_cols = [
        expr(_render_template_sql(templates, name)).alias(name)
        for name, templates in column_templates.items()
    ]
    return specs_df.select(*rendered_cols, col("kind.col1").alias("is_secret"))


def _array_sql(entries: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, entries))})"


def _render_template_sql(templates_sql: str, column_name: str) -> str:
    """Build SQL that selects a template by hashing the row ``id`` and fills in its fields."""

    def choose_sql(entries: str, *salts: str) -> str:
        return f"{entries}[pmod(hash(id, '{column_name}', {', '.join(salts)}), size({entries}))]"

    min_count, max_count = (
        f"CAST(coalesce(get(field, {index}), '1') AS INT)" for index in (1, 2)
    )
    entry_sql = choose_sql("choices[lower(field[0])]", "at", "n")
    cased_sql = f"""CASE field[0] WHEN lower(field[0]) THEN {entry_sql}
        WHEN upper(field[0]) THEN upper({entry_sql}) ELSE initcap({entry_sql}) END"""
    count_sql = choose_sql(f"sequence({min_count}, {max_count})", "at")
    field_sql = f"array_join(transform(sequence(1, {count_sql}), n -> {cased_sql}), '')"
    return f"""array_join(transform(split({choose_sql(templates_sql, "-1")}, '[<>]'), (text, at) ->
        IF(at % 2 = 0, text, transform(array(split(text, ' ')), field -> {field_sql})[0])), '')"""
