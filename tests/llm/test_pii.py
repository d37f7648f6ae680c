"""Tests for PII detection. All addresses and numbers are synthetic or published examples."""

import random

from fundtally.llm.pii import detect_pii
from tests.compare import sort_rows, get_query_plan, rows, to_tuples
from tests.llm import brute_force, corpora

VALIDATED_PII_TYPES = ("email", "ip", "card", "phone")


def scan(spark, texts):
    result = detect_pii(corpora.make_documents_df(spark, enumerate(texts))).toArrow()
    return result.sort_by("doc_id").to_pylist()


def test_validated_spans_match_brute_force(spark):
    rng = random.Random(6)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "1.2.3.4",
        "\U0001f600",
        "\n",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+1 (523) 555-0100",
        "0000000000001",
        "x",
        "(",
        "99999999999",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "x@y.example 10.0.0.1; " * 700, "a@b.c " * 256]
    docs = corpora.pairs(corpora.make_edge_case_documents()) + list(
        enumerate(texts, start=50)
    )
    result = detect_pii(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    )
    validated_spans = [
        (
            doc_id,
            [
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] in VALIDATED_PII_TYPES
            ],
        )
        for doc_id, spans in to_tuples(result.select("doc_id", "spans").toArrow())
    ]
    assert sort_rows(validated_spans) == sort_rows(
        (n, brute_force.find_validated_pii_spans(text)) for n, text in docs
    )
    assert "Python" not in get_query_plan(result) and "Arrow" not in get_query_plan(
        result
    )


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "DE89370400440532013000": "<IBAN>",
        "DE88370400440532013000": None,
        "\U0001f600 4111-1111-1111-1111, ok": "\U0001f600 <CARD>, ok",
        "4111-1111-1111-1112": None,
        "Routing no. 011000015": "Routing no. <ROUTING_NUMBER>",
        "Routing no. 011000016": None,
        "a figure of 011000015": None,
        "call (202) 555-0143": "call <LOCAL_PHONE>",
        "sizes 202 555 0143": None,
        "mine is 219-09-9999": "mine is <SSN>",
        "order 219-09-9999": None,
        "ssn 666-09-9999": None,
        "from 2001:db8::8a2e:370:7334.": "from <IPV6>.",
        "at 2024:10:30 in std::abc": None,
        "a@b.example,c@d.example": "<EMAIL>,<EMAIL>",
        "to root@10.0.0.1 today": "to <EMAIL> today",
        "": None,
    }
    masked = [row["masked_text"] for row in scan(spark, cases)]
    assert masked == [expected or text for text, expected in cases.items()]


def test_scoring_uses_context_and_handles_long_repetitive_input(spark):
    texts = ["host 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4", "ghostly 1.2.3.4"]
    texts += ["7" * 300_000, "7 " * 150_000, "a" * 300_000, "a@" + "b." * 100_000 + "c"]
    scores = [[span["score"] for span in row["spans"]] for row in scan(spark, texts)]
    assert scores == [[0.95], [0.6], [0.3], [0.6], [], [], [], [0.85]]


def test_iban_span_ends_at_country_specific_length(spark):
    texts = [
        "BE68 5390 0754 7034 BIC ABCDBEBB",
        "AT61 1904 3002 3457 3201 2024",
        "NO9386011117947",
    ]
    result = detect_pii(corpora.make_documents_df(spark, list(enumerate(texts))))
    ibans = result.selectExpr("doc_id", "inline(spans)").filter("kind = 'iban'")
    assert rows(ibans, "doc_id", "start", "end") == [(0, 0, 19), (1, 0, 24), (2, 0, 15)]
