"""Secret detection and redaction: a high-recall regex finds candidates, and a random forest filters out false positives.

The scan, including model inference, is one expression of built-in Spark functions, so it needs no shuffle or Python worker.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.scratch import materialize

# Common words in prose, code and placeholders. A candidate made up of these is unlikely to be a secret.
DICTIONARY = tuple("""
    access account action admin and api application assets auth base basic bearer buffer build button cache call change
    check class client code common component config connection content context control core count create current data
    default delete demo docs dummy element env environ error event example factory false field file filter for format
    from function get global group handle header here home http image index info input insert item key language level
    library license line list load local main manager message method model module name network none null number object
    option output package page password path placeholder private process project provider public query read redacted
    replace request required resource response result sample search secret server service session set source state
    static status stream string system table template test text the this time token true type undefined update user
    util value version view window with write your
    """.split())

# Keywords that credentials are assigned to, and the token prefixes documented by their issuers.
_PASSWORD_KEYWORDS = "password|passwd|passphrase|pwd|[_-]pass"
_SECRET_KEYWORDS = f"{_PASSWORD_KEYWORDS}|secret|token|key|credential|credentials|auth|authorization|bearer"
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk-|[sr]k_live_|npm_|hf_|eyJ|-----BEGIN"
# Keywords that indicate a high-entropy but non-secret value, or a placeholder.
_NON_SECRET_KEYWORDS = r"commit|revision|sha\d*|md5|hash|checksum|digest|integrity|etag|uuid|guid|id|base64|public"
_PLACEHOLDER_KEYWORDS = "example|sample|dummy|fake|placeholder|mock|fixture"

# Characters are listed explicitly: Java uses a lookup table for single characters but tests ranges sequentially.
_TOKEN_CHAR = f"[{string.ascii_letters}{string.digits}+/_-]"
# Optional suffix after a keyword, as in SECRET_KEY_BASE.
_KEYWORD_SUFFIX = "(?:[_-]?(?:base|dev|live|new|old|prod|value|[0-9]))?"
_SECRET_KEYWORD_LOOKBEHIND = f"(?<=(?i:(?:{_SECRET_KEYWORDS}){_KEYWORD_SUFFIX}))"
# Some formats store an entry's name and value in two separate fields or XML elements.
_VALUE_FIELD = r""",?+\s*+(?<!\w)["']?+[vV]alue["']?+"""
_VALUE_TAG = r"</(?:name|key)>\s*+<(?:value|string)(?=>)"
_ASSIGNMENT = (
    rf"""["'\]\\]*+(?:: ?(?i:str|string) |{_VALUE_FIELD})?[ \t]*+[=:]++>?+[ \t]*+"""
)
# A line break, after an optional continuation marker. The next line matches only if it contains just a value.
_LINE_END = r"(?:(?<=\s)[|>][-+]?+|[\\(])?+[ \t]*+\r?+\n[ \t]*+"
_LINE_CONTINUATION = rf"""{_LINE_END}(?![A-Z_]++=)(?=(?:"[^"\n]*+"|'[^'\n]*+'|[^\s"':=<]++=*+)[,;)]*+[ \t\r]*+(?:\n|\z))"""
# An assignment, or a function call with a quoted argument.
_KEY_VALUE_BINDING = rf"""(?:{_ASSIGNMENT}(?:{_LINE_CONTINUATION})?+|(?:["'],|\()[ \t]*+(?:{_LINE_CONTINUATION})?+(?=["']))"""
# A plain `key` field next to a `value` field holds the entry's name, not a secret.
_KEY_VALUE_ENTRY = (
    rf"""(?<=\b[kK]ey)["']?+[=:] ?+["']?+[\w.-]++["']?+{_VALUE_FIELD}[=:]"""
)
_PASSWORD_PHRASE = r"(?i:password(?: is)?+|identified by)[ \t]++"
# An opening quote, optionally escaped or with a string literal prefix.
_OPENING_QUOTE = r"""(?:[bru\\]?["'`]++)?+"""
_TAG_END = r"(?:\s[^<>]*+)?>\s*+"
_AUTH_SCHEME = r"(?:(?i:basic|bearer|token)[ \t]++)?+"
_URL_USER = r"://[^\s:/@]*+:"
# A command-line user option, up to the start of its password, as in `-u name:password` and `-u name -ppassword`.
_COMMAND_USER = (
    r"""(?:-u[ \t]*+|--user[ \t=]++)["']?+[A-Za-z][\w.@-]*+(?::(?!//)|[ \t]++-p)"""
)
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"

# These patterns have no maximum length. Matching stays linear because the quantifiers are possessive, and because each
# search for a closing delimiter stops where the next search would begin.
_KEY_BLOCK = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
    r"|(?:(?:\s|\\[rn])++(?:[A-Z][\w-]*+: [^\n\\]*+|[A-Za-z0-9+/=]{16,}+))*+)"
)
_QUOTED_VALUES = [
    *(
        rf"[bru]?{quote}{_AUTH_SCHEME}(?!-----)(?:[^{quote}\\\n]++|\\.)++(?={quote})"
        for quote in "\"'`"
    ),
    rf'\\"{_AUTH_SCHEME}(?!-----)[^"\\\n]++(?=\\")',
]
_VALUE = rf"""(?:{"|".join(_QUOTED_VALUES)}|{_OPENING_QUOTE}{_AUTH_SCHEME}(?!-----)[^\s"'`,;<>]{{4,}}+)"""
_TAG_CONTENT = r"(?!-----)[^<\s]++(?:\s++[^<\s]++)*+(?=\s*+</)"
# Patterns that start at a token boundary: a CLI option, XML element, assignment or call, phrase, or long bare token.
_TOKEN_PATTERNS = [
    rf"(?:(?=-)|(?<=ENV )){_TOKEN_CHAR}++{_SECRET_KEYWORD_LOOKBEHIND}[ \t]++(?![-=:]){_VALUE}",
    rf"(?=-)(?<=\s){_COMMAND_USER}{_VALUE}",
    rf"(?<=<)(?!/){_TOKEN_CHAR}++{_SECRET_KEYWORD_LOOKBEHIND}{_TAG_END}{_TAG_CONTENT}(?!{_VALUE_TAG})",
    rf"{_TOKEN_CHAR}++(?={_KEY_VALUE_BINDING}|{_VALUE_TAG}){_SECRET_KEYWORD_LOOKBEHIND}(?:(?!{_KEY_VALUE_ENTRY}){_KEY_VALUE_BINDING}{_VALUE}|{_VALUE_TAG}>\s*+{_TAG_CONTENT})",
    rf"""{_PASSWORD_PHRASE}(?=["']|[^\s\d]*+\d|\S[^\sA-Z]*+[A-Z]){_VALUE}""",
    rf"""{_TOKEN_CHAR}{{16,}}+(?<!-----BEGIN)(?:\.{_TOKEN_CHAR}{{10,}}+)*+(?:={{1,2}}+(?!["']?[\w+/$]))?""",
]
_CANDIDATE = rf"(?<!{_TOKEN_CHAR})(?:{'|'.join(_TOKEN_PATTERNS)})|{_KEY_BLOCK}|{_URL_USER}[^\s/@]++(?=@)"
# The prefix of a match, i.e. everything before the value.
_KEY_VALUE_SEPARATOR = rf"""(?:{_ASSIGNMENT}|(?:["'],|\()[ \t]*+)(?:{_LINE_END})?+|(?:{_VALUE_TAG})?{_TAG_END}|(?: is(?= ))?[ \t]++"""
_KEYWORD_PREFIX = (
    rf"{_TOKEN_CHAR}++{_SECRET_KEYWORD_LOOKBEHIND}(?:{_KEY_VALUE_SEPARATOR})"
)
_VALUE_PREFIX = rf"^(?:{_URL_USER}|(?:{_KEYWORD_PREFIX}|{_PASSWORD_PHRASE}|{_COMMAND_USER}){_OPENING_QUOTE}{_AUTH_SCHEME}(?=(?s:.)))?"
# Filler that could push a prefix's keyword out of the context window: padding, line breaks, usernames, tag details.
_PREFIX_FILLER = (
    rf"""(?<=\s)\s++|{_LINE_END}|(?<=^://)[^:]++|{_VALUE_TAG}|\s[^<>]*+(?<=["'])(?=>)"""
)
_CONTEXT_CHARS = 48
_CUMSUM_BLOCK_SIZE = 256

# (feature, threshold, left child if feature <= threshold, right child otherwise, vote). A leaf points to itself.
TreeNode = tuple[int, float, int, int, float]


@dataclass(frozen=True)
class SecretForest:
    nodes: Sequence[TreeNode]
    roots: Sequence[int]
    depth: int
    dictionary: Sequence[str]

    @classmethod
    def of(
        cls,
        model: RandomForestClassificationModel,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> SecretForest:
        nodes = []
        node_matches = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
        )
        return cls(
            nodes,
            [_parse_tree(node_matches, nodes) for _ in model.treeWeights],
            model.getMaxDepth(),
            dictionary,
        )

    def votes(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the fraction of trees that classify `value` as a secret, given its surrounding text and file `path`."""
        field_types = ("int", "double", "int", "int", "double")
        feature, threshold, left, right, vote = (
            _array_literal(*column) for column in zip(zip(*self.nodes), field_types)
        )

        def average_votes(features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return F.when(
                    features[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            def add_vote(total: Column, root: Column) -> Column:
                return (
                    total
                    + vote[
                        F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                    ]
                )

            return F.aggregate(
                _array_literal(self.roots, "int"), F.lit(0.0), add_vote
            ) / len(self.roots)

        return _let(
            _extract_features(value, before, after, path, self.dictionary),
            average_votes,
        )


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 50_000,
    trees: int = 31,
    depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most `max_findings` labelled findings, sampled by hash.

    Each finding has a `value`, the text `before` and `after` it, a file `path`, and the label `is_secret`. Rows with
    no value or label are dropped; other nulls are treated as empty strings. If there is only one class, the forest
    always predicts it. With no training rows, it classifies every candidate as a secret.
    """
    input_cols = "value", "before", "after", "path"
    valid_df = (
        findings.select(*input_cols, "is_secret")
        .fillna("")
        .filter((F.col("value") != "") & F.isnotnull("is_secret"))
    )
    sort_keys = F.xxhash64(F.lit(seed), *input_cols), "is_secret"
    features = array_to_vector(
        _extract_features(*map(F.col, input_cols), dictionary)
    ).alias("features")
    sampled_df = (
        valid_df.orderBy(*sort_keys)
        .limit(max_findings)
        .select(features, F.expr("double(is_secret) AS label"))
    )
    # Materialize so that the many training jobs don't each plan and serialize the large feature expressions. Bootstrap
    # sampling is per partition, so coalesce to a single partition to get the same forest on any cluster.
    train_df = materialize(sampled_df, as_table=True).coalesce(1)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretForest(
            [(0, 0.0, 0, 0, 1.0 if min_label is None else min_label)],
            [0],
            0,
            dictionary,
        )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretForest.of(classifier.fit(train_df), dictionary)


def scan_secrets(
    forest: SecretForest,
    text: Column | str = "text",
    path: Column | str | None = None,
    min_votes: float = 0.5,
    replacement: str = "[SECRET]",
) -> Column:
    """Scan the full text and return a struct of `n_candidates`, the detected `secrets`, and the `redacted` text.

    Candidates are private key blocks, runs of 16 or more letters, digits and `+/_-`, passwords in URLs and commands,
    and values bound to keywords like `password` by assignments, calls, CLI options, XML elements or phrases. Such a
    value may be alone on the next line, or in a `value` field next to the keyword. A quoted value extends to its
    closing quote. A candidate is a secret if the fraction of trees voting for it is at least `min_votes`, so ties are
    redacted. Each secret is reported as its `start` (zero-based offset), `length` and `votes`, never its value.

    Pass `path` only if it is a file path: the forest may learn to ignore values in example directories.

    Null or empty text has no candidates or secrets and is returned unchanged. A null path is treated as empty. There
    is no length limit on texts or secrets. Rows are scored independently, so duplicate rows get the same result, other
    columns are ignored, and empty input gives empty output.
    """
    text = F.col(text) if isinstance(text, str) else text
    path = F.lit("") if path is None else F.coalesce(path, F.lit(""))

    def score_match(
        match: Column, previous_match: Column, gap_before: Column, gap_after: Column
    ) -> Column:
        def split_match(prefix: Column) -> Column:
            context = F.concat_ws(
                "",
                previous_match,
                gap_before,
                F.regexp_replace(prefix, _PREFIX_FILLER, ""),
            )
            return F.struct(
                F.concat(gap_before, prefix).alias("before"),
                F.substr(match, F.length(prefix) + 1).alias("value"),
                F.right(context, F.lit(_CONTEXT_CHARS)).alias("context"),
            )

        parsed = _let(F.regexp_extract(match, _VALUE_PREFIX, 0), split_match)
        return _let(
            parsed,
            lambda x: x.withField(
                "votes", forest.votes(x.value, x.context, gap_after, path)
            ),
        )

    def build_report(scored: Column, trailing_text: Column) -> Column:
        def to_span(candidate: Column, end: Column) -> Column:
            length = F.length(candidate.value)
            return F.struct(
                (end - length).alias("start"),
                length.alias("length"),
                candidate.votes.alias("votes"),
            )

        def redact(candidate: Column) -> Column:
            return F.concat(
                candidate.before,
                F.when(is_secret(candidate), replacement).otherwise(candidate.value),
            )

        end_offsets = _cumulative_sum(
            F.transform(scored, lambda x: F.length(x.before) + F.length(x.value))
        )
        secrets = F.filter(F.zip_with(scored, end_offsets, to_span), is_secret)
        return make_result(
            F.size(scored),
            secrets,
            F.concat(F.array_join(F.transform(scored, redact), ""), trailing_text),
        )

    def is_secret(candidate: Column) -> Column:
        return candidate.votes >= min_votes

    def process_matches(matches: Column, gaps: Column) -> Column:
        scored = F.transform(
            matches,
            lambda match, i: score_match(
                match, F.get(matches, i - 1), gaps[i], gaps[i + 1]
            ),
        )
        return _let(
            scored, lambda candidates: build_report(candidates, F.element_at(gaps, -1))
        )

    def make_result(n_candidates: Column, secrets: Column, redacted: Column) -> Column:
        return F.struct(
            n_candidates.alias("n_candidates"),
            secrets.alias("secrets"),
            redacted.alias("redacted"),
        )

    def scan(matches: Column) -> Column:
        no_match_result = make_result(
            F.lit(0),
            F.array().cast("array<struct<start int, length int, votes double>>"),
            text,
        )
        match_result = _let(
            F.split(text, _CANDIDATE), lambda gaps: process_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_result).otherwise(no_match_result)

    return _let(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), scan)


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)
    before = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    after = F.lower(F.left(after, F.lit(_CONTEXT_CHARS)))
    path = F.lower(path)
    word_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    char_features = [
        length,
        F.size(F.array_distinct(F.split(value, ""))),
        *(
            match_ratio(char_class)
            for char_class in (
                "[0-9]",
                "[A-Z]",
                "[0-9a-fA-F]",
                "(?i)[aeiou]",
                "[/_.-]",
                " ",
                r"[^\w\s/.-]",
            )
        ),
        value.rlike(rf"(?<!{_TOKEN_CHAR})(?:{_ISSUER_PREFIXES})|{_URL_USER}[^\s/@]++@"),
        value.rlike(r"^(?:\$\{|\{\{|%\(|\$[A-Z_]+$)|\w[(\[]\)?$|(?i:xxxx)|\*{4}"),
    ]
    transition_features = [
        match_ratio(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio(r"[a-z](?=[A-Z])"),
        match_ratio(r"(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"[A-Za-z0-9](?=[^A-Za-z0-9])"),
    ]
    word_features = [
        1 - F.length(F.regexp_replace(F.lower(value), word_pattern, "")) / length,
        F.lower(value).rlike(_PLACEHOLDER_KEYWORDS),
    ]
    path_features = [
        path.rlike(r"env|conf|secret|credential|settings"),
        path.rlike(rf"{_PLACEHOLDER_KEYWORDS}|[.-]lock\b|\.sum$"),
    ]
    login_pattern = rf"""(?:{_URL_USER}|{_COMMAND_USER}["']?|{_PASSWORD_PHRASE}.?)$"""
    prefix_end_pattern = rf"{_KEYWORD_SUFFIX}(?:_id|\W+(?:is|basic|value|str|string|[bru])|{_TAG_END})*\W*$|{login_pattern}"
    context_features = [
        before.rlike(rf"(?:{_SECRET_KEYWORDS}){prefix_end_pattern}"),
        before.rlike(rf"(?:{_PASSWORD_KEYWORDS}|secret|basic){prefix_end_pattern}"),
        before.rlike(rf"""(?:["'`]|[\w"]>|{_URL_USER})$"""),
        before.rlike(_SECRET_KEYWORDS),
        before.rlike(rf"(?<![a-z])(?:{_NON_SECRET_KEYWORDS})(?:[ _]?key)?\W*$"),
        before.rlike(rf"""{_ASSIGNMENT}["'`]?$"""),
        F.concat(before, after).rlike(_PLACEHOLDER_KEYWORDS),
    ]
    feature_groups = (
        char_features,
        transition_features,
        word_features,
        path_features,
        context_features,
    )
    return F.array(
        *(feature.cast("double") for group in feature_groups for feature in group)
    )


def _parse_tree(node_matches: Iterator[re.Match], nodes: list[TreeNode | None]) -> int:
    """Parse the next tree from a model's pre-order debug string, append it to `nodes`, and return its root index."""
    feature, threshold, vote = next(node_matches).groups()
    index = len(nodes)
    nodes.append(None)
    if vote is None:
        nodes[index] = (
            int(feature),
            float(threshold),
            _parse_tree(node_matches, nodes),
            _parse_tree(node_matches, nodes),
            0.0,
        )
    else:
        nodes[index] = (0, 0.0, index, index, float(vote))
    return index


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once per row, even if `body` uses it repeatedly or inside loops."""
    return F.transform(F.array(value), body)[0]


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal from a single string, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def _cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sum of an array, using block sums to avoid summing every prefix in full on long arrays."""

    def sum_slice(values: Column, start: Column, count: Column) -> Column:
        return F.aggregate(
            F.slice(values, start + 1, count), F.lit(0), lambda acc, x: acc + x
        )

    def cumsum_from_blocks(values: Column, block_sums: Column) -> Column:
        def prefix_sum(_: Column, index: Column) -> Column:
            n_blocks = (index / _CUMSUM_BLOCK_SIZE).cast("int")
            offset = index % _CUMSUM_BLOCK_SIZE
            return sum_slice(block_sums, F.lit(0), n_blocks) + sum_slice(
                values, index - offset, offset + 1
            )

        return F.transform(values, prefix_sum)

    def compute_cumsum(values: Column) -> Column:
        block_starts = F.sequence(F.lit(0), F.size(values), F.lit(_CUMSUM_BLOCK_SIZE))
        block_sums = F.transform(
            block_starts,
            lambda start: sum_slice(values, start, F.lit(_CUMSUM_BLOCK_SIZE)),
        )
        return _let(block_sums, lambda sums: cumsum_from_blocks(values, sums))

    return _let(numbers, compute_cumsum)
