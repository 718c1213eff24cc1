"""Tests for the license scanner: exact matches against a naive search, and fuzzy matches."""

import random
import re
from collections import Counter

import pytest

from budgetweave.llm.license_scan import WORD, inverse_document_frequencies, scan
from budgetweave.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


def find_phrase_positions(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    matches = [
        (phrase.label, pos)
        for phrase in PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.text.split())] == phrase.text.lower().split()
    ]
    return len(words), *sorted(matches)


def _score_license_notices(spark, texts):
    rows = scan(make_documents_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [{m.label: m.score for m in row.matches if not m.verbatim} for row in rows]


def test_finds_all_verbatim_phrase_occurrences(spark):
    rng = random.Random(0)
    words = "CC by by-sa All rights, reserved. general Public license licenseé".split()
    random_rows = [(100 + n, " ".join(rng.choices(words, k=400))) for n in range(30)]
    trailing_match_text = generate_text(50_000, 1) + " all\nRIGHTS_reserved"
    rows = [*make_edge_case_rows(), *random_rows, (50, trailing_match_text), (51, "by")]
    result_df = scan(make_documents_df(spark, rows))
    assert "Python" not in get_physical_plan(result_df)
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            *sorted(match[:2] for match in row.matches if match.verbatim),
        )
        for row in result_df.collect()
    ) == Counter((doc_id, *find_phrase_positions(text)) for doc_id, text in rows)


def test_detects_notices_individually_and_combined(spark):
    texts = [
        f"{generate_text(20, 1)} {notice.text}. {generate_text(20, 2)}"
        for notice in NOTICES
    ]
    *individual, combined = _score_license_notices(spark, [*texts, " ".join(texts)])
    assert all(
        notice.label in scores
        for notice, scores in zip(NOTICES, individual, strict=True)
    )
    assert combined == {notice.label: 1 for notice in NOTICES}


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_proximity(spark):
    reworded, title, other_version, no_phrase, scattered = _score_license_notices(
        spark,
        [
            "Distribution and reuse in source and binary forms, with or without any modification, "
            "are permitted, provided the following conditions are met",
            "Apache License, Version 2.0",
            "Licensed under the Apache License, Version 1.1, not 0 or 2",
            "Released under the MIT and no other license",
            f"Licensed under {generate_text(9, 1)} the Apache License {generate_text(9, 2)} Version 2.0",
        ],
    )
    assert 0.6 < reworded["bsd"] < 1 and list(title) == ["apache-2.0"]
    assert other_version == no_phrase == scattered == {}


def test_rarer_words_have_higher_idf(spark):
    docs_df = spark.createDataFrame(
        [(["the", "mit"],), (["the"],), ([],)], "present array<string>"
    )
    idf = inverse_document_frequencies(docs_df, ["the", "mit", "absent"])
    assert 0 < idf["the"] < idf["mit"] < idf["absent"]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase of own"):
        scan(
            make_documents_df(spark, []),
            [LicenseTemplate("own", "for internal use", ("external",))],
        )


def test_empty_input_returns_no_matches(spark):
    assert scan(make_documents_df(spark, [])).collect() == []
