"""Tests for pattern-based and assignment-based secret detection. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.queries import secret_findings
from salesmart.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_rows
from tests.support import assert_same_rows, rows_of, sample_data_dir

SECRET_VALUE = "n0t!Re@l#9"
FRAGMENTS = [
    *"\"'=: \néf-",
    "Token",
    "api_key",
    "ſecret",
    "AKIA",
    "X1" * 4,
    "0a" * 6,
    "passwd=",
]


def reference_secret_spans(text: str, group: int = 1) -> list[tuple]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text: str) -> list[tuple[str, str]]:
    return [
        (text[s.start : s.end], s.target) for s in scan(text) if s.kind == "literal"
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10).map("".join))
def test_pattern_findings_match_reference_regexes(text):
    assert [s[:3] for s in scan(text) if s.kind != "literal"] == reference_secret_spans(
        text
    )


@pytest.mark.parametrize(
    "syntax",
    [
        'é🙂 dbPwd = "{}"',
        "export DB_PASS={}",
        '{{"client_credentials": "{}"}}',
        "  passphrase: {}\n",
        "const signingKey: string = `{}`;",
        "pwd := '{}'",
        "$config['pwd'] => '{}'",
        '#define ADMIN_PASS "{}"',
        "<password>{}</password>",
        '<add key="Pwd" value="{}"/>',
        'System.setProperty("db.pwd", "{}");',
        'connect(user="me", pwd="{}")',
        'dsn = "Server=db;Pwd={};"',
        'private_key = """{}"""',
        "run --db-pass={} --verbose",
    ],
)
def test_detects_secret_literal_in_each_syntax(syntax):
    assert [value for value, _ in literals(syntax.format(SECRET_VALUE))] == [
        SECRET_VALUE
    ]


def test_constants_propagate_through_references_concatenation_and_interpolation():
    source = (
        'a = "x9!k"\nunused = "q7#Lm2$z"\nb = a + "7Zp%"\nc = b\nDB_PWD="${c}-w!"\n'
    )
    assert literals(source) == [
        ("x9!k", "DB_PWD"),
        ("7Zp%", "DB_PWD"),
        ("-w!", "DB_PWD"),
    ]
    assert literals(f'v = "f1rst!Value"\nv = "{SECRET_VALUE}"\npwd = v') == [
        (SECRET_VALUE, "pwd")
    ]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{SECRET_VALUE}"',
        f'pwd_file = "{SECRET_VALUE}"',
        f'compass = "{SECRET_VALUE}"',
        f'if pwd == "{SECRET_VALUE}":',
        'pwd = os.environ["DB_PWD"]',
        "pwd = ask_user()",
        "pwd = user_input",
        'pwd = "${FROM_ELSEWHERE}"',
        'pwd = "<your value>"',
        'pwd = "ab"',
        "the pass: närrower than before",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    "piece", ["a=", 'a="', "a = a + a\n", "a", "a.", "<a>", 'a="""', "$"]
)
def test_detects_secret_after_long_repetitive_input(piece):
    assert literals(piece * 50_000 + f"\npwd = '{SECRET_VALUE}'") == [
        (SECRET_VALUE, "pwd")
    ]


def test_edge_case_rows_are_scanned_and_redacted(spark):
    secret_text = f'é token = "{"ab12" * 8}", pwd="{SECRET_VALUE}"'
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, secret_text), (None, secret_text)]
    )
    kinds = rows_of(find_secrets(docs_df).select("secrets.kind"))
    assert_same_rows(
        kinds, [([],)] * len(EDGE_CASE_TEXTS) + [(["assign", "hex", "literal"],)] * 2
    )

    redacted_df = redact_secrets(docs_df)
    redacted_text = 'é token = "[SECRET]", pwd="[SECRET]"'
    assert redacted_df.columns == docs_df.columns and scan(redacted_text) == []
    assert_same_rows(
        rows_of(redacted_df.select("text")),
        zip([*EDGE_CASE_TEXTS, redacted_text, redacted_text]),
    )
    assert rows_of(find_secrets(documents(spark, []))) == []


def test_sample_findings_match_reference_regexes(spark):
    expected = []
    for row in sample_rows("documents", "sf0.01"):
        spans = reference_secret_spans(row["text"], group=0)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert_same_rows(
        rows_of(secret_findings(spark, sample_data_dir("sf0.01"))), expected
    )


def test_findings_list_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    access_key = "AKIA" + "X1" * 8
    cases = [
        ('🙂 Api_Key": "abc123"', (1, 0, 0), "assign:2:19", ""),
        (f"token={'0a' * 12}", (1, 0, 1), "assign:0:30,hex:6:30", ""),
        (
            f"{access_key}TOKEN={access_key}",
            (1, 2, 0),
            "access:0:25,assign:20:46,access:26:46",
            "",
        ),
        (
            f'secret=abc123 pwd="{SECRET_VALUE}"',
            (1, 0, 0),
            "assign:0:13",
            ",literal:19:29",
        ),
        ("token=a", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + literal_spans,
        )
        for doc_id, (_, counts, pattern_spans, literal_spans) in enumerate(cases)
    ]
    assert_same_rows(rows_of(secret_findings(spark, str(tmp_path))), expected)
