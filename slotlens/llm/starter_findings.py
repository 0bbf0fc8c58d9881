"""Synthetic labelled findings for training an initial secret classifier until real ones exist. All values are fake."""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.secret_scan import DICTIONARY
from slotlens.scratch import materialize

_HEX_CHARS = string.digits + "abcdef"
_UPPER_ALPHANUMERIC_CHARS = string.ascii_uppercase + string.digits
_ALPHANUMERIC_CHARS = string.ascii_letters + string.digits
_BASE64_CHARS = _ALPHANUMERIC_CHARS + "+/"
# Syllable onsets, vowels and codas, used to generate long pseudo-words.
_SYLLABLE_PARTS = (
    ",b,ch,d,f,g,h,k,l,m,n,p,qu,r,s,sch,st,t,th,tr,v,w,z".split(","),
    "a,e,e,i,o,u,ei,io,ou".split(","),
    ",,,ch,l,n,nd,ng,nt,r,s,t".split(","),
)
_FILLER_WORDS = (
    tuple(
        "a again be enter forgot is must not of please short strong the to too wrong you".split()
    )
    * 5
)

# Prefixes that precede a value: credential names, non-secret identifier names, or neutral text.
_SECRET_PREFIXES = tuple(
    'token = "|api_key: |SECRET_KEY=|"client_secret": "|password=|Password: |Bearer |the token is |--api-key |<token>|'
    "'access_token' => '".split("|")
)
_QUOTED_PASSWORD_PREFIXES = (
    'password = "',
    '"password": "',
    "'passwd' => '",
    "secret: '",
    '--passphrase "',
    "<password>",
)
_PASSWORD_PREFIXES = (
    "password=",
    "DB_PASSWD=",
    "pwd: ",
    "secret: ",
    "postgres://app:",
    "--password ",
    "SMTP_PASS=",
)
_NON_SECRET_PREFIXES = (
    "commit ",
    "sha256:",
    'checksum = "',
    "request_id=",
    "ETag: ",
    "md5 ",
    "base64,",
    "public_key: ",
)
_INFORMAL_PASSWORD_PREFIXES = (
    "the password is ",
    "password ",
    "'db_password', '",
    'setPassword("',
    "IDENTIFIED BY '",
)
# A plain word after these prefixes is a variable, an entry name or prose rather than a secret.
_KEYWORD_PREFIXES = (
    "password=",
    "Password: ",
    "secret: ",
    "token = ",
    "--password ",
    'key = "',
    '"key": "',
    "<key>",
)
_NEUTRAL_PREFIXES = ("", "", "", '"', "(", "value = ")
_PATHS = ("", "", "", "web", "src/app.py", "notes.txt", "config/settings.yml", ".env")
_EXAMPLE_PATHS = ("tests/fixtures/login.json", "examples/client.py", "mocks/auth.js")


class _RowRandom:
    """Builds pseudo-random columns that are deterministic per row id. Each draw is independent of previous draws."""

    def __init__(self, seed: int):
        self._seed, self._throws = seed, itertools.count()

    def between(self, low: int, high: int, *salt_cols: Column) -> Column:
        row_hash = F.xxhash64(
            "id", F.lit(f"{self._seed}/{next(self._throws)}"), *salt_cols
        )
        return (F.pmod(row_hash, F.lit(high - low + 1)) + low).cast("int")

    def one_of(self, options: Sequence[str], *salt_cols: Column) -> Column:
        return F.split(F.lit("\0".join(options)), "\0")[
            self.between(0, len(options) - 1, *salt_cols)
        ]

    def either(self, *options: Column) -> Column:
        return F.elt(self.between(1, len(options)), *options)

    def run(
        self,
        options: Sequence[str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> Column:
        positions = F.sequence(F.lit(1), self.between(min_count, max_count))
        return F.array_join(
            F.transform(positions, lambda position: self.one_of(options, position)),
            separator,
        )

    def syllables(self, min_count: int, max_count: int) -> Column:
        def make_syllable(position: Column) -> Column:
            return F.concat(
                *(self.one_of(options, position) for options in _SYLLABLE_PARTS)
            )

        return F.array_join(
            F.transform(
                F.sequence(F.lit(1), self.between(min_count, max_count)), make_syllable
            ),
            "",
        )


def generate_synthetic_findings(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `count` findings for `fit_secret_forest`: credentials in common formats, plus hard negatives."""
    rng = _RowRandom(seed)
    hex_string = rng.run(_HEX_CHARS, 16, 64)
    long_word = rng.syllables(4, 9)
    uuid = F.concat_ws(
        "-", *(rng.run(_HEX_CHARS, size, size) for size in (8, 4, 4, 4, 12))
    )
    random_token = rng.either(
        hex_string,
        F.upper(hex_string),
        rng.run(_ALPHANUMERIC_CHARS, 16, 48),
        rng.run(_BASE64_CHARS, 24, 88),
        uuid,
    )
    issued_token = rng.either(
        F.concat(
            rng.one_of(("AKIA", "ASIA")), rng.run(_UPPER_ALPHANUMERIC_CHARS, 16, 16)
        ),
        F.concat(F.lit("AKIA"), rng.run(string.ascii_uppercase + "234567", 16, 16)),
        F.concat(
            rng.one_of(("ghp_", "AIza", "glpat-", "sk-", "sk_live_", "hf_")),
            rng.run(_ALPHANUMERIC_CHARS, 20, 48),
        ),
        F.concat_ws(
            "-",
            F.lit("xoxb"),
            rng.run(string.digits, 10, 13),
            rng.run(_ALPHANUMERIC_CHARS, 16, 24),
        ),
        F.concat(
            F.lit("eyJ"),
            F.concat_ws(".", *(rng.run(_ALPHANUMERIC_CHARS, 20, 80) for _ in range(3))),
        ),
        F.format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
            rng.run(_BASE64_CHARS, 32, 400),
        ),
    )
    password = rng.either(
        rng.run(_ALPHANUMERIC_CHARS + "!#$%&*", 8, 24),
        F.concat(rng.run(_HEX_CHARS, 10, 24), rng.run("!#$%&*.", 1, 3)),
        F.concat(F.initcap(rng.syllables(2, 3)), rng.run(string.digits + "!", 1, 4)),
        F.concat(rng.syllables(2, 3), rng.run(string.digits, 1, 4)),
    )
    quoted_password = rng.either(
        password,
        rng.run(_ALPHANUMERIC_CHARS + " ;,:@=+^?!", 8, 32),
        rng.syllables(2, 4),
    )
    basic_auth = F.base64(
        F.concat_ws(":", rng.one_of(DICTIONARY), password).cast("binary")
    )
    sentence = F.concat(
        F.initcap(rng.one_of(DICTIONARY)),
        F.lit(" "),
        rng.run(DICTIONARY + _FILLER_WORDS, 0, 7, " "),
    )
    identifier = rng.either(
        *(rng.run(DICTIONARY, 2, 6, separator) for separator in "_-/"),
        F.upper(rng.run(DICTIONARY, 2, 5, "_")),
        F.concat(
            F.replace(F.initcap(rng.run(DICTIONARY, 2, 5, " ")), F.lit(" ")),
            rng.one_of(("", "2", "V10")),
        ),
        F.concat_ws(
            "-", rng.run(string.digits, 2, 4), rng.syllables(1, 3), rng.syllables(2, 4)
        ),
    )
    placeholder = rng.either(
        identifier,
        F.format_string("${%s}", F.upper(rng.run(DICTIONARY, 1, 3, "_"))),
        F.concat(rng.run(DICTIONARY, 2, 3, "."), rng.one_of(("", "(", "()", "["))),
        F.concat(
            rng.one_of(("", "", "sk-", "ghp_")),
            F.repeat(rng.one_of("xX*0"), rng.between(8, 36)),
        ),
        rng.one_of(DICTIONARY),
    )
    number = rng.either(
        rng.run(string.digits, 16, 22),
        F.concat_ws("-", *(rng.run(string.digits, 3, 4) for _ in range(4))),
        uuid,
    )
    word = rng.either(
        long_word,
        F.upper(long_word),
        F.initcap(long_word),
        F.repeat(rng.one_of("-_"), 24),
    )

    # Compute expressions shared by several cases once, as columns.
    shared_cols = {
        "random_code": random_token,
        "issued": issued_token,
        "password": password,
    }
    random_token, issued_token, password = map(F.col, shared_cols)

    # Each case is (value, possible prefixes, possible paths, is_secret).
    cases = [
        (
            issued_token,
            _NEUTRAL_PREFIXES * 2 + _SECRET_PREFIXES + ("access_key_id = ",),
            _PATHS * 2 + _EXAMPLE_PATHS,
            True,
        ),
        (random_token, _SECRET_PREFIXES, _PATHS, True),
        (password, _PASSWORD_PREFIXES + _INFORMAL_PASSWORD_PREFIXES, _PATHS, True),
        (quoted_password, _QUOTED_PASSWORD_PREFIXES, _PATHS, True),
        (
            basic_auth,
            ("Authorization: Basic ", '"authorization": "Basic ', "auth = "),
            _PATHS,
            True,
        ),
        (
            F.rtrim(sentence),
            _QUOTED_PASSWORD_PREFIXES + ('key = "', "<key>", '"token": "'),
            _PATHS,
            False,
        ),
        (
            rng.syllables(1, 3),
            _KEYWORD_PREFIXES + _INFORMAL_PASSWORD_PREFIXES,
            _PATHS + _EXAMPLE_PATHS,
            False,
        ),
        (
            random_token,
            _NON_SECRET_PREFIXES + _NEUTRAL_PREFIXES,
            _PATHS + ("package-lock.json",),
            False,
        ),
        (
            rng.either(
                random_token, password, F.concat(issued_token, F.lit("EXAMPLE"))
            ),
            _SECRET_PREFIXES,
            _EXAMPLE_PATHS,
            False,
        ),
        (
            placeholder,
            _SECRET_PREFIXES
            + _PASSWORD_PREFIXES
            + _QUOTED_PASSWORD_PREFIXES
            + _INFORMAL_PASSWORD_PREFIXES,
            _PATHS + _EXAMPLE_PATHS,
            False,
        ),
        (
            rng.either(identifier, number, F.concat(issued_token, F.lit("EXAMPLE"))),
            _NEUTRAL_PREFIXES,
            _PATHS,
            False,
        ),
        (word, _NEUTRAL_PREFIXES, _PATHS, False),
    ]
    values, prefixes, paths, labels = zip(*cases)
    case_index = (F.col("id") % len(cases) + 1).cast("int")
    base_df = spark.range(count).withColumns(shared_cols)
    findings_df = base_df.select(
        F.elt(case_index, *values).alias("value"),
        F.concat_ws(
            " ",
            rng.run(DICTIONARY, 1, 4, " "),
            F.elt(case_index, *map(rng.one_of, prefixes)),
        ).alias("before"),
        F.concat(F.lit(" "), rng.run(DICTIONARY, 1, 4, " ")).alias("after"),
        F.elt(case_index, *map(rng.one_of, paths)).alias("path"),
        F.element_at(F.lit(list(labels)), case_index).alias("is_secret"),
    )
    # Materialize, because predicate pushdown would otherwise copy these large expressions into every filter.
    return materialize(findings_df, as_table=True)
