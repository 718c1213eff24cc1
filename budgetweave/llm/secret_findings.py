"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

Real credentials cannot be shipped, so every value is randomly generated in a published format.
Reviewed findings use the same schema and can supplement or replace this data.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    xxhash64,
)

from budgetweave.llm.expressions import nested_literal
from budgetweave.llm.secret_scan import DICTIONARY

_HEX = list(digits + "abcdef")
_BASE32 = list(ascii_uppercase + "234567")
_UPPER_AND_DIGITS = list(ascii_uppercase + digits)
_BASE62 = list(ascii_letters + digits)
_BASE64 = [*_BASE62, "+", "/"]
_PASSWORD_CHARS = list(ascii_lowercase * 2 + ascii_uppercase + digits * 3 + "!#$%*_-")
_MASKS = ["xxxx", "XXXX", "0000", "****"]
_SYLLABLES = [
    consonant + vowel for consonant in "bdghlmnrst" for vowel in "aeiou"
] + list("nrst")

# Context that immediately precedes a value.
_SECRET_CONTEXTS = [
    "password=",
    'password: "',
    "DB_PASSWD=",
    "pwd=",
    'token = "',
    "access_token=",
    "api_key: ",
    '"apiKey": "',
    "SECRET_KEY='",
    "client_secret=",
    "Authorization: Bearer ",
    "the password is ",
    "postgres://app:",
]
_BENIGN_CONTEXTS = [
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    "hash: ",
    'ETag: "',
    "request_id=",
    '"id": "',
    "uuid: ",
    "order ",
    "version=",
    "card ",
    "public_key: ",
]
_NEUTRAL_CONTEXTS = [
    "name=",
    'title: "',
    "note: ",
    "class = ",
    "url=",
    'src="',
    "mode: ",
]
_FREE_TEXT_CONTEXTS = ["", "see ", "and the ", "of ", "\n", "(", '"']
_MIXED_CONTEXTS = (
    _SECRET_CONTEXTS
    + _NEUTRAL_CONTEXTS
    + _BENIGN_CONTEXTS[:4]
    + 3 * _FREE_TEXT_CONTEXTS
)
_NON_SECRET_CONTEXTS = _BENIGN_CONTEXTS + _NEUTRAL_CONTEXTS + 2 * _FREE_TEXT_CONTEXTS

_TRAILING_CONTEXTS = ["", " and the", '"\n', ", then", "\n"]
_PATHS = ["", "web", "crawl/news", "src/main.py", "docs/readme.md", "deploy/config.yml"]
_PATHS_BY_LABEL = {
    True: [".env", "app/settings.py"],
    False: ["tests/fixtures.py", "examples/a.md"],
}


def _make_finding_spec(
    is_secret: bool,
    contexts: list,
    prefixes: list,
    parts: list,
    min_parts: int,
    max_parts: int,
) -> dict:
    """Build a spec for values made of a prefix and ``min_parts`` to ``max_parts`` random parts."""
    return {
        "is_secret": is_secret,
        "before": contexts,
        "starts": prefixes,
        "parts": parts,
        "sizes": list(range(min_parts, max_parts + 1)),
        "paths": 2 * _PATHS + _PATHS_BY_LABEL[is_secret],
    }


def _prefix_dictionary_words(separator: str) -> list[str]:
    return [separator + word for word in DICTIONARY]


_FINDING_SPECS = [
    # Credentials identifiable by their format.
    _make_finding_spec(True, _MIXED_CONTEXTS, ["AKIA", "ASIA"], _BASE32, 16, 16),
    _make_finding_spec(
        True, _MIXED_CONTEXTS, ["AKIA", "ASIA"], _UPPER_AND_DIGITS, 16, 16
    ),
    _make_finding_spec(
        True,
        _MIXED_CONTEXTS,
        ["ghp_", "gho_", "ghs_", "github_pat_", "glpat-"],
        _BASE62,
        20,
        60,
    ),
    _make_finding_spec(
        True,
        _MIXED_CONTEXTS,
        ["AIza", "hf_", "npm_", "sk-", "sk_live_", "xoxb-"],
        _BASE62,
        24,
        48,
    ),
    _make_finding_spec(
        True,
        _MIXED_CONTEXTS,
        ["eyJ", "-----BEGIN PRIVATE KEY-----\n"],
        _BASE64,
        60,
        200,
    ),
    # Credentials identifiable only by the preceding key name.
    _make_finding_spec(True, _SECRET_CONTEXTS, [""], _HEX, 12, 32),
    _make_finding_spec(True, _SECRET_CONTEXTS, [""], _HEX, 32, 64),
    _make_finding_spec(True, _SECRET_CONTEXTS, [""], _BASE64, 16, 64),
    _make_finding_spec(True, _SECRET_CONTEXTS, [""], _UPPER_AND_DIGITS, 16, 40),
    _make_finding_spec(True, _SECRET_CONTEXTS, [""], _PASSWORD_CHARS, 8, 20),
    # Hashes, ids, encoded data and numbers.
    _make_finding_spec(False, _NON_SECRET_CONTEXTS, [""], _HEX, 8, 64),
    _make_finding_spec(False, _NON_SECRET_CONTEXTS, [""], [*_HEX, "-", "-"], 36, 36),
    _make_finding_spec(False, _NON_SECRET_CONTEXTS, [""], _BASE64, 8, 120),
    _make_finding_spec(False, _NON_SECRET_CONTEXTS, [""], _UPPER_AND_DIGITS, 16, 30),
    _make_finding_spec(False, _NON_SECRET_CONTEXTS, [""], list(digits), 8, 24),
    # Placeholders, identifiers, paths and long words.
    _make_finding_spec(
        False, _SECRET_CONTEXTS, ["", "sk-", "ghp_", "AKIA"], _MASKS, 2, 9
    ),
    _make_finding_spec(
        False,
        _SECRET_CONTEXTS,
        ["your", "my", "change", "$ENV", "os.environ"],
        _prefix_dictionary_words("_"),
        1,
        4,
    ),
    _make_finding_spec(
        False,
        _MIXED_CONTEXTS,
        ["AKIA", "ASIA", "DEFAULT"],
        [w.upper() for w in DICTIONARY],
        2,
        4,
    ),
    _make_finding_spec(
        False,
        _MIXED_CONTEXTS,
        ["get", "self.", "new"],
        [word.title() for word in DICTIONARY],
        2,
        5,
    ),
    _make_finding_spec(
        False,
        _MIXED_CONTEXTS,
        ["/usr", "v2", "sk", "npm"],
        _prefix_dictionary_words("/") + _prefix_dictionary_words("-"),
        2,
        6,
    ),
    _make_finding_spec(
        False,
        _NON_SECRET_CONTEXTS + _SECRET_CONTEXTS[:3],
        ["", "A", "Re"],
        _SYLLABLES,
        4,
        14,
    ),
]
_FINDING_SPEC_SCHEMA = (
    "struct<is_secret boolean, before array<string>, starts array<string>, parts array<string>, "
    "sizes array<int>, paths array<string>>"
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_spec: int = 300, seed: int = 0
) -> DataFrame:
    """Generate labelled findings, deterministically for a given seed.

    Returns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """
    spec = col("kind")

    def random_choice(choices: Column, salt: Column | str) -> Column:
        hash_value = xxhash64(lit(seed), "id", "kind_number", lit(salt))
        return choices[pmod(hash_value, size(choices)).cast("int")]

    positions = sequence(lit(1), random_choice(spec["sizes"], "size"))
    parts = transform(
        positions, lambda position: random_choice(spec["parts"], position)
    )
    exploded_specs = posexplode(
        nested_literal(_FINDING_SPECS, f"array<{_FINDING_SPEC_SCHEMA}>")
    ).alias("kind_number", "kind")
    spec_rows = spark.range(0, rows_per_spec, numPartitions=2).select(
        "id", exploded_specs
    )
    return spec_rows.select(
        concat(random_choice(spec["starts"], "start"), array_join(parts, "")).alias(
            "value"
        ),
        random_choice(spec["before"], "before").alias("before"),
        random_choice(lit(_TRAILING_CONTEXTS), "after").alias("after"),
        random_choice(spec["paths"], "path").alias("path"),
        spec["is_secret"].alias("is_secret"),
    )
