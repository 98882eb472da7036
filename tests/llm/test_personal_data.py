"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    random_text,
    load_shared_texts,
)
from tests.support import create_df, shared_data_dir, sorted_tuples
from tillhouse.llm import plans
from tillhouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    find_seeds,
    redact,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_seeds(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seeds_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        *"..  -+@()a1🙂\n",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "10.0.0.1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_reference_seeds(text)
    )
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_RULES)
    assert sorted_tuples(find_seeds(create_corpus_df(spark, texts))) == expected


def test_long_runs_avoid_catastrophic_backtracking_and_stack_overflow(spark):
    texts = [
        f"{fragment * 200_000} x a@b.cd" for fragment in ("a", "1", "1 ", "a.", "1-a")
    ]
    spans_df = find_personal_data(
        create_corpus_df(spark, [*texts, "x@y" + ".z" * 200_000])
    )
    expected = [
        *((doc_id, len(text) - 6, len(text)) for doc_id, text in enumerate(texts)),
        (5, 0, 400_003),
    ]
    assert sorted_tuples(spans_df, "doc_id", "start", "end") == expected


def test_bootstrapping_iteratively_finds_new_identifiers_from_seeds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(10)]
    lines = [
        *(f"call me +1 555 010 {1000 + n}" for n in range(40)),
        *(f"call me {number}" for number in local_numbers),
        *(f"Telefon: {number}" for number in [*local_numbers, "030/4455"]),
        "seen elsewhere 030/4455",
        *(f"invoice INV-{1000 + n}" for n in range(20)),
        *(
            f"the {value}"
            for n in range(10)
            for value in (f"u{n}@example.org", f"10.0.0.{n}")
        ),
        "the 2024-01-05",
        "call me tomorrow",
    ]
    texts = [
        f"{random_text(n, 5)} {line} {random_text(-n, 5)}"
        for n, line in enumerate(lines, 1)
    ]

    def find_identifiers(config: BootstrapConfig) -> list[tuple[str, str]]:
        spans = (
            find_personal_data(create_corpus_df(spark, texts), config)
            .where("kind = 'identifier'")
            .collect()
        )
        return sorted(
            (texts[span.doc_id][span.start : span.end], span.like) for span in spans
        )

    assert find_identifiers(BootstrapConfig(turns=1)) == sorted(
        (number, "phone") for number in local_numbers * 2
    )
    assert find_identifiers(BootstrapConfig()) == sorted(
        (number, "phone") for number in [*local_numbers, "030/4455"] * 2
    )


def test_bootstrapping_follows_entire_pattern_chain(spark):
    values_by_step = [[f"+1 555 010 {1000 + n}" for n in range(400)]]
    values_by_step += [
        [f"ID-{step}-{n:03}" for n in range(size)]
        for step, size in enumerate((120, 50, 22, 8, 1), 1)
    ]
    texts = [
        f"{prefix} {value}"
        for prefix, old, new in zip("abcde", values_by_step, values_by_step[1:])
        for value in old + new
    ]
    spans = (
        find_personal_data(create_corpus_df(spark, texts))
        .where("kind = 'identifier'")
        .collect()
    )
    assert {texts[span.doc_id][span.start : span.end] for span in spans} == set().union(
        *values_by_step[1:]
    )


def test_seeds_of_custom_kind_recover_held_out_values_in_shared_documents(spark):
    texts = load_shared_texts("sf0.01")
    tokens = sorted(
        {
            token.lower()
            for text in texts.values()
            for token in re.findall(r'= "(\w{40})"', text)
        }
    )
    known_df = create_df(
        spark,
        ({"value": token, "kind": "token"} for token in tokens[2:]),
        "value string, kind string",
    )
    spans = (
        find_personal_data(create_corpus_df(spark, texts), known=known_df)
        .where("kind = 'identifier'")
        .collect()
    )
    assert (
        sorted({texts[span.doc_id][span.start : span.end].lower() for span in spans})
        == tokens
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🙂 é ann@example.org, 10.0.0.1": "🙂 é [EMAIL], [IP]",
        "root@10.0.0.1 and 4111 1111 1111 1111.": "[EMAIL] and [CARD].",
        "+1 (555) 010-2000": "[PHONE]",
        "a@b.cd " * 3000: "[EMAIL] " * 3000,
        "4111 1111 1111 1112 and 1.2.3.456": "4111 1111 1111 1112 and 1.2.3.456",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert index_by_doc_id(
        redact(create_corpus_df(spark, list(cases))), "text"
    ) == dict(enumerate(cases.values()))


def test_shared_document_span_counts_and_digests_match_reference(spark):
    def summarize_spans(text: str) -> tuple:
        spans = find_reference_seeds(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            sha256(serialized.encode()).hexdigest(),
        )

    result_df = plans.personal_data_spans(spark, shared_data_dir("sf0.01"))
    expected = {
        doc_id: summarize_spans(text)
        for doc_id, text in load_shared_texts("sf0.01").items()
    }
    assert (
        index_by_doc_id(
            result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )
