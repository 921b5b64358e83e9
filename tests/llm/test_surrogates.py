"""All names, numbers and addresses in this file are synthetic test data."""

import ipaddress
import re
from collections import Counter

import pytest

from matchform.llm import queries
from matchform.llm.entities import KINDS, EntityDetector, surrogate
from matchform.llm.names import GIVEN_NAMES, script_name
from matchform.llm.surrogates import assign_surrogates, replace_entities
from tests.llm.made_up import generate_text, table, with_clashing_columns

KEY = b"a key for the tests"


def detect_mentions(text):
    return [
        (kind, text[start:end])
        for start, end, kind, _ in EntityDetector().mentions(text)
    ]


def make_surrogate(text, attempt=0):
    (mention,) = EntityDetector().mentions(text)
    return KINDS[mention.kind].dress(
        text, surrogate(mention.kind, mention.value, KEY, attempt)
    )


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def shape(text):
    return [(script_name(c), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "Jo.Doe+77@mail5.example.com"),
        ("email", "почта@example.org"),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "078-05-1120"),
        ("phone", "+1 (343) 555-6039"),
        ("phone", "343.555.6039"),
        ("phone", "+49 30 1234 5678"),
        ("ipv4", "87.115.9.130"),
    ],
)
def test_surrogate_is_valid_and_preserves_format(kind, written):
    assert detect_mentions(f"See {written}, or ({written}).") == [(kind, written)] * 2
    for attempt in range(8):
        replaced = make_surrogate(written, attempt)
        assert replaced != written and shape(replaced) == shape(written)
        assert detect_mentions(replaced) == [(kind, replaced)]


def test_compressed_and_expanded_ipv6_share_surrogate():
    short = "2001:db8::8a2e:370:7334"
    long = "2001:0db8:0000:0000:0000:8a2e:0370:7334"
    assert ipaddress.ip_address(make_surrogate(short)) == ipaddress.ip_address(
        make_surrogate(long)
    )
    assert [len(make_surrogate(address)) for address in (short, long)] == [
        len(short),
        len(long),
    ]


def test_adjacent_entities_are_detected_separately():
    entities = [
        "4111111111111111",
        "+1 (343) 555-6039",
        "87.115.96.130",
        "a.1@b.org",
        "10.0.0.1",
    ]
    assert [mention for _, mention in detect_mentions(" ".join(entities))] == entities


def test_ignores_non_pii_numbers_and_capitalized_words():
    text = "Apache License, Version 2.0. On 2024-01-15 at 12:30:45, Anna paid 4111111111111112 "
    assert (
        detect_mentions(
            text + "for 1.2.3.4.5 and 300.1.1.1, or 3.4111111111111111 @ std::map"
        )
        == []
    )


@pytest.mark.parametrize(
    ("given", "family", "gender", "ending"),
    [
        ("Sophie", "O'Quill", "female", ""),
        ("Иван", "Вымыслов", "male", "(ов|ев|ский)"),
        ("Ольга", "Вымыслова", "female", "(ова|ева|ская)"),
        ("Νίκος", "Φανταστάκης", "male", "ς"),
    ],
)
def test_name_surrogates_preserve_gender_and_script(given, family, gender, ending):
    kind = f"{gender}_name"
    assert detect_mentions(f"Ask {given} {family}.") == [
        (kind, given),
        ("family_name", family),
    ]
    for attempt in range(8):
        new_given = surrogate(kind, given.lower(), KEY, attempt)
        new_family = surrogate("family_name", family.lower(), KEY, attempt)
        assert GIVEN_NAMES[new_given] == gender and re.search(f"{ending}$", new_family)
        assert set(map(script_name, new_given + new_family)) == {script_name(given[0])}


def test_entity_surrogates_are_consistent_across_documents(spark):
    texts = [
        "😀 Mary Quillfeather called +1 (343) 555-6039. Later Quillfeather's son saw MARY.",
        "Ms. Quillfeather has 343-555-6039, and Mr. Zebulon Inkwell has 343-555-6038.",
    ]
    docs = table(spark, enumerate(texts))
    rows = sorted(replace_entities(docs, KEY).collect())
    first, second = ([row.text[e.start : e.end] for e in row.entities] for row in rows)
    assert rows[0].text == "😀 {} {} called {}. Later {}'s son saw {}.".format(*first)
    assert (
        first[1] == first[3] == second[0] != second[3] and first[4] == first[0].upper()
    )
    assert re.sub(r"\D", "", first[2]) == "1" + second[1].replace("-", "")
    assert second[1] != second[4] and rows[1].entities[2].kind == "male_name"
    assert not any(
        mention in rows[n].text
        for n in (0, 1)
        for _, mention in detect_mentions(texts[n])
    )
    assert sorted(replace_entities(docs.repartition(3), KEY).collect()) == rows
    assert sorted(replace_entities(docs, b"another key").collect()) != rows


def test_surrogates_are_unique_and_disjoint_from_inputs_in_dense_domains(spark):
    entities = [("ipv4", ".".join(str(number))) for number in range(1_000, 9_000, 2)]
    entities += [(f"{gender}_name", name) for name, gender in GIVEN_NAMES.items()]
    rows = assign_surrogates(
        spark.createDataFrame(entities * 2, ["kind", "value"]), KEY
    ).collect()
    assert sorted((row.kind, row.value) for row in rows) == sorted(entities)
    assert len({row.surrogate for row in rows} - {row.value for row in rows}) == len(
        entities
    )


def test_replaces_skewed_entity_and_preserves_edge_case_rows(spark, odd_docs, no_docs):
    skewed_rows = [
        (None, "a@b.org"),
        *[(9, "a@b.org")] * 200,
        (10, f"{generate_text(1, 50_000)} A@B.ORG"),
    ]
    docs = odd_docs.union(with_clashing_columns(table(spark, skewed_rows)))
    replaced = replace_entities(docs, KEY, spans=None)
    assert replaced.dtypes == docs.dtypes
    changed = Counter(replaced.collect()) - Counter(odd_docs.collect())
    suffix_counts = Counter(row.text[-7:].lower() for row in changed.elements())
    assert suffix_counts == {make_surrogate("a@b.org"): 202}
    assert replaced.count() == docs.count()
    assert replace_entities(no_docs, KEY).collect() == []


def test_query_replaces_only_pii(spark, corpus_dir, corpus_texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    rows = queries.surrogate_texts(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts) and any(row.n_entities for row in rows)
    for row in rows:
        original_text = corpus_texts[row.doc_id]
        assert pii_pattern.split(row.text) == pii_pattern.split(original_text)
        for value in pii_pattern.findall(original_text):
            assert (value in row.text) == (value.isdigit() and not passes_luhn(value))
