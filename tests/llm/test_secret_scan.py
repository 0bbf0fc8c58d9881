"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from slotlens.llm import queries
from slotlens.llm.secret_scan import (
    DICTIONARY,
    SecretForest,
    _extract_features,
    fit_secret_forest,
    scan_secrets,
)
from slotlens.llm.starter_findings import generate_synthetic_findings
from slotlens.scratch import materialize
from tests.builders import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX_TOKEN = "9f2c41d07be85a3366c0de1f4a7b92e05d18c3ab"
KEY_BODY = "\nTWFkZVVwRm9yVGhlVGVzdHM0aB9+xQ/7Lk2Zp0Rr\nb25seUFuRXhlcmNpc2U=\n"

# Pairs of a text template and the secret value that fills its placeholder.
SECRETS = [
    ('Ünï token = "{}" here', HEX_TOKEN),
    ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
    ("use {} for now", "AKIA" + "Q7MZ3XK2VB5NWT4H"),
    ("pushed with {}.", "ghp_" + "u8Kd02LmQz7RtY5vBn1XcA9sEf3GhJ6wPo4I"),
    ("login password={} and go", "c07d9e1ab4f2388e5a"),
    ("MAIL_SERVER_PASSWORD={}\nPORT=25", "tr0Ub4dor&3x"),
    ("mysql://admin:{}@db.internal/shop", "Zk8!pq2Lw"),
    ("Authorization: Bearer {}", "mF9xB54q1JqMz0PwL7tRc2Vd"),
    (
        "key: {}\nrest",
        "-----BEGIN RSA " + f"PRIVATE KEY-----{KEY_BODY}-----END RSA PRIVATE KEY-----",
    ),
    ("Authorization: Basic {}\nAccept: */*", "bWFyaWE6aHVudGVyMiFwYXNz"),
    ("curl -H 'Authorization: Basic {}' host", "Ym9iOnMzY3IzdA=="),
    ("export HEROKU_API_KEY={}", "5b1f0c3e-9a47-4d82-b6e1-07c9f2a8d34b"),
    ("  'password' => '{}',", "Vx7!kq09Lm"),
    ("mysql --user root --password {} shop", "Wint3r!2o24"),
    ("<user>me</user><password>{}</password>", "p4ss W0rd;x"),
    ('password = "{}"; next', "ab;C9,x 'Q7\\\"z"),
    ("password" + " " * 300 + '=\t\t  "{}"', "Jd82!xQp0a"),
    ("config['api_token'] = '{}'", HEX_TOKEN),
    ("redis://" + "u" * 15 + ".name" * 30 + ":{}@cache", "Zk8!pq2Lw"),
    (
        "use {}",
        ".".join(["eyJ" + "hbGciOiJSU0EtT0FFUCJ9", *["OKOawDo13gRp2ojaHV7L"] * 7]),
    ),
    ("define('DB_PASSWORD', '{}');", "1p4UzOVaOU"),
    ('conn.setPassword("{}");', "Zq7XdJT!T7Xz"),
    ("my password is {} now", "L33l6qu1Y!"),
    ('password: str = b"{}"', "ulp8FHiLbE"),
    ('<add key="DbPassword" value="{}"/>', "saQWY7stX9"),
    ("CREATE USER a IDENTIFIED BY '{}';", "to#DPV6yJA3i"),
    ("SECRET_KEY_BASE={}", HEX_TOKEN),
    (r"\"password\":\"{}\"", "CBMXgq6KSpbTA"),
    ("db:\n  password:\n    {}\n  port: 5432", "Hq4!zr8Wk2"),
    ("Password:\r\n{}\r\nThanks", "n7Gv#2xPqa"),
    ("api_token: >-\n  {}\n", HEX_TOKEN),
    ("password: |\n  {}", "uT5m9Qx2Lb"),
    ('const clientSecret =\n  "{}";', HEX_TOKEN),
    ('PASSWORD = (\n    "{}"\n)', "r8 Kd;2pZw!"),
    ("password = \\\n    '{}'", "Bv6$wq1Nzt"),
    ('conn.setPassword(\n    "{}");', "Xc3!vb7Qme"),
    ("secret:\n  password: {}\n", "Lp9w2Kz!x4"),
    ("API_KEY=\nDB_PASSWORD={}\n", "Fj3k8Qw!z1"),
    ("- name: DB_PASSWORD\n  value: {}\n- name: PORT", "Yw8r3Tn!c5"),
    ('[("Key": "SMTP_PASSWORD", "Value": "{}")]', "Gm2x9Vd#k7"),
    ('"name":"api_token","value":"{}"', HEX_TOKEN),
    ("<name>store.ConnectionPassword</name>\n  <value>{}</value>", "Dk5z1Rq!w8"),
    ("<key>Password</key>\n\t<string>{}</string>", "Sx7c4Mb!p3"),
    ("ENV DB_PASSWORD {}\nRUN make", "Nv6t2Jh!q9"),
    ("curl -u deploy:{} https://host.org", "Wb4y8Fs!g2"),
    ("mysql -u root -p{} shop", "Cz9e5Lk!u6"),
]
NON_SECRETS = [
    'fields = ["password", "username"]',
    '"password": "Please enter your password"',
    "<key>CFBundleDisplayName</key>",
    "connect(user=user, password=password)",
    "use the --password option",
    f"fixed in commit {HEX_TOKEN}.",
    "password=${DATABASE_PASSWORD}",
    'api_key = "your_api_key_here"',
    "token = request.header.get(",
    "see https://host.org/docs/api/reference/index and AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft INTERNATIONALIZATION",
    "order 4111111111111111 of 123e4567-e89b-12d3-a456-426614174000",
    "Password:\nSubmit\n",
    "- name: DB_PASSWORD\n  value: ${DATABASE_PASSWORD}",
    "curl -u user:password host",
    "docker run -u node:node image",
]
KEYS_WITHOUT_VALUES = [
    "DB_PASSWORD=\nDB_PORT=5432\nDB_HOST=\n",
    "password:\n  minLength: 8",
    "Enter the password:\n\nR2D2 will open the door",
    '<add key="Retries3" value="5"/>',
    "<key>Version2</key><string>1.0.3b</string>",
    "<p><password></password> R2D2 opens it</p>",
    "docker run -u 1000:1000 image",
    "mysql -u root -p shop2024",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def scan(spark, forest, *texts, path: str | None = None) -> list:
    files_df = table(
        spark, "text string, path string", [(text, path) for text in texts]
    )
    return [
        row[0]
        for row in files_df.select(scan_secrets(forest, "text", "path")).collect()
    ]


def test_secrets_are_located_and_redacted(spark, forest):
    results = scan(
        spark, forest, *(template.format(value) for template, value in SECRETS)
    )
    assert [result.redacted for result in results] == [
        template.format("[SECRET]") for template, _ in SECRETS
    ]
    spans = [
        [(secret.start, secret.length) for secret in result.secrets]
        for result in results
    ]
    assert spans == [
        [(template.index("{}"), len(value))] for template, value in SECRETS
    ]


@pytest.mark.parametrize(
    "ending",
    ["\n=Q2k9\n-----END PGP PRIVATE KEY BLOCK-----", ""],
    ids=["whole", "cut off"],
)
def test_100kb_key_block_with_header_lines_is_redacted(spark, forest, ending):
    header = (
        "-----BEGIN PGP "
        + "PRIVATE KEY BLOCK-----\nVersion: made-up 1.0\nComment: for a test\n"
    )
    block = header + f"\n{KEY_BODY.split()[0]}" * 2500 + ending
    assert (
        scan(spark, forest, f"see {block} so far")[0].redacted == "see [SECRET] so far"
    )


def test_unterminated_patterns_are_scanned_in_linear_time(spark):
    reject_all_forest = SecretForest([(0, 0.0, 0, 0, 0.0)], [0], 0, DICTIONARY)
    texts = [("-----BEGIN " + "PRIVATE KEY----- " + "x " * 500) * 2000]
    texts += [
        fragment * 300_000
        for fragment in ("<key ", "://a:", "- ", "key:\n", "-u.", " -u a", "key</key> ")
    ]
    texts += [f"password:{' ' * 300_000}\n{' ' * 300_000}{HEX_TOKEN}"]
    assert [
        result.redacted for result in scan(spark, reject_all_forest, *texts)
    ] == texts


def test_votes_match_spark_ml_trees_and_ties_are_redacted(spark):
    input_cols = [F.col(name) for name in ("value", "before", "after", "path")]
    training_cols = {
        "features": array_to_vector(_extract_features(*input_cols, DICTIONARY)),
        "label": F.col("is_secret").cast("double"),
    }
    findings = materialize(
        generate_synthetic_findings(spark, count=300).withColumns(training_cols)
    )
    model = RandomForestClassifier(numTrees=4, maxDepth=6, seed=1).fit(findings)
    trees = model.trees
    scored_rows = findings.select(
        "features", SecretForest.of(model).votes(*input_cols)
    ).take(60)
    assert [votes for _, votes in scored_rows] == [
        sum(tree.predict(features) for tree in trees) / 4 for features, _ in scored_rows
    ]
    tied_forest = SecretForest(
        [(0, 0.0, 0, 0, 0.0), (0, 0.0, 1, 1, 1.0)], [0, 1], 0, DICTIONARY
    )
    assert scan(spark, tied_forest, HEX_TOKEN)[0].redacted == "[SECRET]"


def test_document_secrets_query_ignores_source_name_and_extra_columns(spark, tmp_path):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (0, f'token = "{HEX_TOKEN}"', "en", name, 0)
            for name in ("web", "web_sample", None)
        ],
    )
    with_conflicting_columns(docs).withColumn("scan", F.lit(0)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        rows(queries.document_secrets(spark, str(tmp_path)), "redacted")
        == [('token = "[SECRET]"',)] * 3
    )


def test_forest_filters_out_false_positive_candidates(spark, forest):
    results = scan(spark, forest, *NON_SECRETS)
    assert [result.redacted for result in results] == NON_SECRETS and all(
        result.n_candidates for result in results
    )
    assert (
        scan(spark, forest, f'token = "{HEX_TOKEN}"', path="tests/fixtures/a.py")[
            0
        ].secrets
        == []
    )


def test_key_without_value_does_not_capture_following_text(spark, forest):
    assert [
        result.n_candidates for result in scan(spark, forest, *KEYS_WITHOUT_VALUES)
    ] == [0] * len(KEYS_WITHOUT_VALUES)


def test_held_out_findings_are_classified_accurately(spark, forest):
    votes = forest.votes(*map(F.col, ("value", "before", "after", "path")))
    correct_flags = (
        generate_synthetic_findings(spark, count=2000, seed=1)
        .select((votes >= 0.5) == F.col("is_secret"))
        .collect()
    )
    assert sum(row[0] for row in correct_flags) > 0.98 * 2000


def test_handles_null_empty_and_long_texts(spark, forest):
    line = f'token = "{HEX_TOKEN}"\n'
    filler = generate_text(200_000, 0) + " "
    null_result, empty_result, long_result = scan(
        spark, forest, None, "", filler + line * 600
    )
    assert (
        tuple(null_result) == (0, [], None)
        and tuple(empty_result) == (0, [], "")
        and scan(spark, forest) == []
    )
    assert long_result.redacted == filler + 'token = "[SECRET]"\n' * 600
    assert [secret.start for secret in long_result.secrets] == [
        len(filler) + 9 + i * len(line) for i in range(600)
    ]


def test_forest_learns_from_custom_labels(spark):
    labeled_rows = [
        (f"{HEX_TOKEN}{i}", None, None, path, path is None)
        for i in range(40)
        for path in (None, "app.conf")
    ]
    edge_cases = [
        (None, "", "", "", True),
        (HEX_TOKEN, "", "", "", None),
        labeled_rows[0],
    ]
    forest = fit_secret_forest(
        with_conflicting_columns(
            table(spark, FINDINGS_SCHEMA, labeled_rows + edge_cases)
        )
    )
    assert [
        len(scan(spark, forest, HEX_TOKEN, path=path)[0].secrets)
        for path in (None, "db.conf")
    ] == [1, 0]


@pytest.mark.parametrize(
    "verdicts, redacted", [([], "[SECRET]"), ([True], "[SECRET]"), ([False], HEX_TOKEN)]
)
def test_fewer_than_two_classes_yield_constant_forest(spark, verdicts, redacted):
    forest = fit_secret_forest(
        table(spark, FINDINGS_SCHEMA, [("x", "", "", "", label) for label in verdicts])
    )
    assert scan(spark, forest, HEX_TOKEN)[0].redacted == redacted


def test_document_secrets_query_redacts_only_sample_tokens_without_python_udfs_or_shuffle(
    spark, large_data, capsys
):
    result_df = queries.document_secrets(spark, large_data)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    texts = spark.read.parquet(f"{large_data}/documents.parquet").toPandas().text
    expected = texts.str.replace(
        r'(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", regex=True
    )
    assert (expected != texts).sum() > 100 and list(
        result_df.toPandas().redacted
    ) == list(expected)
