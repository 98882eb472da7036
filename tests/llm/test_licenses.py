from __future__ import annotations

import re
from itertools import product

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    random_text,
    load_shared_texts,
)
from tests.support import shared_data_dir, sorted_tuples
from tillhouse.llm import plans
from tillhouse.llm.license_notices import NOTICES
from tillhouse.llm.licenses import ScanConfig, find_licenses, build_templates


def test_detects_every_notice_with_correct_license_at_any_offset(spark):
    texts, expected = [], []
    for name, notice in (
        (name, notice) for name, notices in NOTICES.items() for notice in notices
    ):
        for offset in (0, 7, 61, 128):
            expected.append(
                (
                    len(texts),
                    name,
                    offset,
                    offset + len(re.findall(r"[^\W_]+", notice)),
                    1.0,
                )
            )
            texts.append(
                f"{random_text(offset, offset)}\n{notice}\n{random_text(1, 128 - offset)}"
            )
    assert sorted_tuples(find_licenses(create_corpus_df(spark, texts))) == expected


def test_reworded_notices_match_and_scattered_words_do_not(spark):
    mit_notice = NOTICES["MIT"][1]
    words = mit_notice.split()
    texts = [
        "/* " + mit_notice.upper().replace(", ", ",\n * ") + " */",
        mit_notice.replace("person", "party"),
        f"{random_text(1, 50_000)} All rights reserved. {random_text(2, 40)} Released under the MIT License. All rights reserved",
        " ".join(words[:12]),
        f" {random_text(3, 200)} ".join(
            " ".join(words[i : i + 8]) for i in range(0, len(words), 5)
        ),
        "all rights are reserved",
        *EDGE_CASE_TEXTS,
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted_tuples(
        find_licenses(create_corpus_df(spark, texts)),
        "doc_id",
        "start_word",
        "license",
        "containment",
    ) == [
        (0, 0, "MIT", 1.0),
        (1, 0, "MIT", 24 / 27),
        (2, 50_000, all_rights_reserved, 1.0),
        (2, 50_044, "MIT", 1.0),
        (2, 50_048, all_rights_reserved, 1.0),
    ]


def test_isolated_shingle_does_not_extend_match_over_adjacent_notices(spark):
    prefix = "This work is licensed under the GNU General Public License, version 3. All rights reserved."
    matches_df = find_licenses(
        create_corpus_df(spark, [f"{prefix} {NOTICES['Apache-2.0'][1]}"])
    )
    assert sorted_tuples(matches_df, "start_word", "end_word", "license") == [
        (6, 12, "GPL-3.0"),
        (12, 15, "LicenseRef-All-Rights-Reserved"),
        (15, 46, "Apache-2.0"),
    ]


def test_detects_two_full_notices_in_one_window_without_false_positives(spark):
    full_notices = [
        (name, notices[-1], len(re.findall(r"[^\W_]+", notices[-1])))
        for name, notices in NOTICES.items()
    ]
    texts, expected = [], []
    for (name, notice, n_words), (next_name, next_notice, next_n_words), gap in product(
        full_notices, full_notices, (0, 9, 30, 70)
    ):
        expected += [
            (len(texts), 0, n_words, name),
            (len(texts), n_words + gap, n_words + gap + next_n_words, next_name),
        ]
        texts.append(f"{notice}\n{random_text(gap, gap)}\n{next_notice}")
    assert (
        sorted_tuples(
            find_licenses(create_corpus_df(spark, texts)),
            "doc_id",
            "start_word",
            "end_word",
            "license",
        )
        == expected
    )


def test_matches_fully_cover_heavily_repeated_notice(spark):
    spans = sorted_tuples(
        find_licenses(create_corpus_df(spark, ["All rights reserved. " * 5000])),
        "start_word",
        "end_word",
    )
    assert {position for start, end in spans for position in range(start, end)} == set(
        range(15_000)
    )


def test_lsh_bands_bound_worst_case_miss_probability(spark):
    config = ScanConfig()
    for template in build_templates(spark, NOTICES, config).collect():
        n_shingles = len(template.shingles)
        min_similarity = template.needed / (
            2 * template.stride + n_shingles - template.needed
        )
        assert template.stride >= 1.25 * n_shingles
        assert (
            1 - min_similarity**config.rows_per_band
        ) ** template.bands <= config.miss_probability


def test_shared_document_licenses_match_phrase_search(spark):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }

    def find_licenses_by_phrase(text: str) -> str:
        normalized = " ".join(re.findall(r"[^\W_]+", text.lower()))
        return ",".join(
            name
            for name, phrase in phrases.items()
            if f" {phrase} " in f" {normalized} "
        )

    expected = {
        doc_id: find_licenses_by_phrase(text)
        for doc_id, text in load_shared_texts("sf0.01").items()
    }
    assert set(phrases) <= set(expected.values())
    assert (
        index_by_doc_id(
            plans.license_scan(spark, shared_data_dir("sf0.01")), "licenses"
        )
        == expected
    )
