"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are fictional."""

import ipaddress
import re

import pytest

from quotelake.llm import queries
from quotelake.llm.pii import assign_surrogates, replace_personal_data
from quotelake.llm.pii_entities import GIVEN_NAMES
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows

KEY = b"made up for the tests"
TEXTS = {
    "email": "jo.doe7@mail.example.org",
    "shouted email": "JO.DOE7@MAIL.EXAMPLE.ORG",
    "phone": "+1 (202) 555-0143",
    "same phone": "202.555.0143",
    "foreign phone": "+49 30 1234567",
    "card": "4111111111111111",
    "same card": "4111-1111-1111-1111",
    "address": "192.0.2.17",
    "social security": "000-12-3456",
    "hex secret": 'token = "00ff00ff00ff00ff00ff00ff00ff00ff12345678"',
    "vendor secret": "ghp_" + "NotARealToken123" * 2,
    "woman": "Mrs. Laura Whitfield",
    "man": "Thomas Whitfield",
    "story": "Emma Marsh-Lee met Dr. Okafor. Later Emma wrote to Okafor, signed Marsh-Lee.",
    "cyrillic woman": "Ольга Петрова",
    "cyrillic man": "Иван Петров",
    "greek man": "Νίκος Παπαδόπουλος",
    "account": "GB00 ZZZZ 1234 5698 7654 32",
    "same account": "GB00ZZZZ12345698765432",
    "numeric account": "DE00 1234 5678 0000 0000 01",
    "clean": "Version 1.2.3.4.5 of 2024-01-02 cost 999.999.999.999 tokens; the password: unknown.",
    "full names": "Dr. Xavier Dupont met Mary Jane Watson. Then Watson wrote to Dupont.",
    "short name": "Mr. Dupont",
    "linked name": "Prof. Ludwig K. van Marsh-Lee-Quill",
    "neighbours": "Thomas Whitfield Mr. Dupont Jo.doe7@mail.example.org",
    "long hex": "00ff" * 5_000,
    "long vendor": "ghp_" + "NotARealToken123" * 80,
    "long quoted": 'password = "' + "Not!A.Real#One" * 80 + '"',
    "long bare": "token=" + "NotARealToken" * 80 + "1",
    "long": f"{generate_text(1, 70_000)} jo.doe7@mail.example.org",
}


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def run_pii_replacement(spark, texts, key=KEY):
    result_df = replace_personal_data(make_documents_df(spark, enumerate(texts)), key)
    return [text for _, text in collect_rows(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def new(spark):
    return dict(zip(TEXTS, run_pii_replacement(spark, TEXTS.values())))


@pytest.mark.parametrize("name", list(TEXTS)[:11])
def test_surrogate_changes_value_and_preserves_format(new, name):
    assert new[name] != TEXTS[name] and shape(new[name]) == shape(TEXTS[name])


def test_surrogates_are_valid_for_entity_type(new):
    ipaddress.IPv4Address(new["address"])
    assert new["email"].endswith(".org") and new["foreign phone"].startswith("+49 ")
    assert re.fullmatch('token = "[0-9a-f]{40}"', new["hex secret"])
    assert new["vendor secret"].startswith("ghp_") and new["card"].startswith("4")
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(new["card"][::-1]))
    assert sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def test_iban_surrogate_preserves_country_and_has_valid_checksum(new):
    for name in ("account", "same account", "numeric account"):
        assert (
            shape(new[name]) == shape(TEXTS[name]) and new[name][:2] == TEXTS[name][:2]
        )
        assert new[name][4:] != TEXTS[name][4:]
        rearranged = (new[name][4:] + new[name][:4]).replace(" ", "")
        assert (
            int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1
        )
    assert new["account"].replace(" ", "") == new["same account"]


def test_entity_maps_to_same_surrogate_across_formats(new):
    assert new["shouted email"] == new["email"].upper()
    assert new["long"] == f"{generate_text(1, 70_000)} {new['email']}"
    assert extract_digits(new["phone"]) == "1" + extract_digits(new["same phone"])
    assert extract_digits(new["same card"]) == new["card"]
    pattern = r"(\w+) (\S+) met Dr\. (\w+)\. Later \1 wrote to \3, signed \2\."
    match = re.fullmatch(pattern, new["story"])
    assert match and not {"Emma", "Marsh-Lee", "Okafor"} & set(match.groups())


def test_name_surrogates_preserve_gender_script_and_shared_surnames(new):
    for name, script_and_gender in {
        "woman": ("Latin", "female"),
        "man": ("Latin", "male"),
        "cyrillic woman": ("Cyrillic", "female"),
        "cyrillic man": ("Cyrillic", "male"),
        "greek man": ("Greek", "male"),
    }.items():
        given_name, surname = new[name].split()[-2:]
        assert given_name in GIVEN_NAMES[script_and_gender] and not {
            given_name,
            surname,
        } & set(TEXTS[name].split())
    assert new["woman"].startswith("Mrs. ") and new["woman"].endswith(
        new["man"].split()[1]
    )
    assert re.fullmatch("[А-Я][а-я]+ов", new["cyrillic man"].split()[1])
    assert new["cyrillic woman"].endswith(new["cyrillic man"].split()[1] + "а")
    assert re.fullmatch("[Α-Ω][α-ω]+ος", new["greek man"].split()[1])


def test_replaces_all_name_parts(new):
    pattern = r"Dr\. (\w+) (\w+) met (\w+) (\w+) (\w+)\. Then \5 wrote to \2\."
    match = re.fullmatch(pattern, new["full names"])
    originals = ["Xavier", "Dupont", "Mary", "Jane", "Watson"]
    assert match and all(
        surrogate != original for surrogate, original in zip(match.groups(), originals)
    )
    assert new["short name"] == f"Mr. {match[2]}"
    assert shape(new["linked name"]) == shape(TEXTS["linked name"])
    assert " van " in new["linked name"] and not re.search(
        "Ludwig|Marsh|Quill", new["linked name"]
    )
    assert (
        new["neighbours"]
        == f"{new['man']} {new['short name']} {new['email'].capitalize()}"
    )


@pytest.mark.parametrize(
    "name", ["long hex", "long vendor", "long quoted", "long bare"]
)
def test_long_secret_is_fully_replaced(new, name):
    assert new[name][-20:] != TEXTS[name][-20:] and shape(new[name]) == shape(
        TEXTS[name]
    )


def test_non_pii_values_are_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_surrogate_is_deterministic_per_key(spark, new):
    assert run_pii_replacement(spark, [TEXTS["email"]]) == [new["email"]]
    assert run_pii_replacement(spark, [TEXTS["email"]], b"another key" * 9) != [
        new["email"]
    ]


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    originals = [f"{n:02}" for n in range(70)]
    schema = {"kind": "string", "identity": "string"}
    entities_df = create_small_df(
        spark, [("phone", number) for number in originals], schema
    )
    mapping = dict(
        collect_rows(assign_surrogates(entities_df, KEY), "identity", "surrogate")
    )
    assert list(mapping) == originals
    assert len(set(mapping.values()) - set(originals)) == len(originals)
    assert sum(len(surrogate) == 2 for surrogate in mapping.values()) >= 25


def test_preserves_edge_case_rows_and_replaces_duplicates_consistently(spark, new):
    rows = (
        make_edge_case_documents()
        + [(None, f"{TEXTS['card']}, {TEXTS['address']}.")] * 2
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "entity_types")
    actual = replace_personal_data(docs_df, KEY).collect()
    assert_conflicting_columns_preserved(actual)
    pseudonymized_row = (
        None,
        f"{new['card']}, {new['address']}.",
        ["card", "ip_address"],
    )
    expected = [(*row, []) for row in make_edge_case_documents()] + [
        pseudonymized_row
    ] * 2
    assert sort_rows(
        (row.doc_id, row.text, row.entity_types) for row in actual
    ) == sort_rows(expected)


def test_replaces_only_pii_in_sample_corpus(spark, sample_dir):
    pii_pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{40}|\d{16}|\d+\.\d+\.\d+\.\d+"
    before = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    after = collect_rows(
        queries.pseudonymize_corpus(spark, sample_dir), "doc_id", "text"
    )
    input_text, output_text = (
        "\n".join(text for _, text in rows) for rows in (before, after)
    )
    assert re.split(pii_pattern, input_text) == re.split(pii_pattern, output_text)
    pairs = set(
        zip(re.findall(pii_pattern, input_text), re.findall(pii_pattern, output_text))
    )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
