# All names, addresses and numbers in this file are synthetic test data.

import ipaddress
import re
import time
from datetime import date, timedelta
from itertools import product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    generate_text,
)
from tonegauge.llm.entities import find_mentions, iban_remainder, luhn_remainder
from tonegauge.llm.names import GIVEN_NAMES, get_unicode_script, stem_length
from tonegauge.llm.surrogate_values import generate_surrogate, match_mention_format
from tonegauge.llm.surrogates import assign_surrogates, replace_personal_data

KEY = b"made up"
FORMATTED_PII = {
    "Jo.Ann_42@mail.example.org": "email",
    "иван@пример.рф": "email",
    "+1 (017) 555-7713": "phone",
    "212.555.0148": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "078-05-1120": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "00:1a:2b:3c:4d:5e": "mac",
    "0A-1B-2C-3D-4E-5F": "mac",
    "221B Quill Pond Street": "address",
    "12, rue de la Marmotte": "address",
    "Finkenstraße 14a": "address",
    "Calle del Lince, 5": "address",
}


def pseudonymise_texts(spark, texts, key=KEY):
    return collect_by_id(replace_personal_data(documents(spark, texts), key), "text")


def get_format_mask(text):
    return re.sub(
        r"[^\W\d_]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", text),
    )


@pytest.mark.parametrize(("mention", "kind"), FORMATTED_PII.items())
def test_surrogate_preserves_entity_kind_and_format(mention, kind):
    (detected,) = find_mentions(f"See:\n😀 {mention}, or not.")
    assert detected[:3] == (7, 7 + len(mention), kind)
    for key in map(bytes, range(1, 30)):
        surrogate = match_mention_format(
            mention, kind, generate_surrogate(key + KEY, kind, detected.value, 0)
        )
        assert surrogate != mention and [
            match.kind for match in find_mentions(surrogate)
        ] == [kind]
        assert kind == "ipv6" or get_format_mask(surrogate) == get_format_mask(mention)


def test_adjacent_mentions_have_correct_boundaries():
    for pair in product(FORMATTED_PII, repeat=2):
        text = " ".join(pair)
        assert (
            tuple(text[mention.start : mention.end] for mention in find_mentions(text))
            == pair
        )


@pytest.mark.parametrize(
    "piece",
    ["1", "1 ", "1:", "+2", "a.", "@a", "Dr. ", "Anna ", "1 Aa ", "A. ", "born "],
)
def test_detection_runs_in_linear_time_on_repetitive_text(piece):
    start_time = time.process_time()
    list(find_mentions(piece * 50_000 + "@"))
    assert time.process_time() - start_time < 20


def test_surrogates_have_valid_check_digits():
    assert luhn_remainder(generate_surrogate(KEY, "card", "4111111111111111", 0)) == 0
    assert (
        iban_remainder(generate_surrogate(KEY, "iban", "gb82west12345698765432", 0))
        == 1
    )


def test_text_without_pii_is_unchanged(spark):
    pii_like_text = (
        "Apache License, Version 2.0. At 12:30:45 on 2024-01-05, v1.2.3.4.5 cost 1,000."
    )
    texts = [*EDGE_CASE_TEXTS, pii_like_text, generate_text(1, 50_000)]
    assert pseudonymise_texts(spark, texts) == texts


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary O'Neil met John Baker. Mary left; Baker stayed.",
        "Dr. Baker",
        "Ольга Петрова, Иван Петров",
    ]
    latin_text, titled_name, cyrillic_text = pseudonymise_texts(spark, texts)
    latin_female, latin_male, surname = re.fullmatch(
        r"(\w+) \w'\w+ met (\w+) (\w+)\. \1 left; \3 stayed\.", latin_text
    ).groups()
    assert (
        latin_female in GIVEN_NAMES["LATIN", "female"]
        and latin_male in GIVEN_NAMES["LATIN", "male"]
    )
    assert (
        titled_name == f"Dr. {surname}"
        and surname.istitle()
        and not re.search("Mary|John|Baker|Neil", latin_text)
    )
    cyrillic_female, stem, cyrillic_male = re.fullmatch(
        r"(\w+) (\w+)ова, (\w+) \2ов", cyrillic_text
    ).groups()
    assert (
        cyrillic_female in GIVEN_NAMES["CYRILLIC", "female"]
        and cyrillic_male in GIVEN_NAMES["CYRILLIC", "male"]
    )
    assert stem != "Петр" and {get_unicode_script(letter) for letter in stem} == {
        "CYRILLIC"
    }


def test_surrogate_is_consistent_across_formats_and_depends_on_key(spark, either_plan):
    texts = [
        "+1 (212) 555-0148",
        "212-555-0148",
        "ada@example.org",
        "ADA@EXAMPLE.ORG",
        "bob@example.org, " * 3000,
    ]
    international, national, lower, upper, same_domain = pseudonymise_texts(
        spark, texts
    )
    assert re.sub(r"\D", "", international) == "1" + national.replace("-", "")
    assert (
        upper == lower.upper()
        and same_domain == f"{same_domain[:3]}{lower[3:]}, " * 3000
        and same_domain[:3] != lower[:3]
    )
    assert pseudonymise_texts(spark, texts[:1], b"another") != [international]


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    addresses = [".".join(octets) for octets in product("123", *["123456789"] * 3)]
    entities_df = create_df(
        spark, (("ipv4", address) for address in addresses), "kind string, value string"
    )
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, KEY).collect()
    ]
    assert (
        len(set(map(ipaddress.IPv4Address, surrogates)))
        == len(surrogates)
        == len(addresses)
    )
    assert set(surrogates).isdisjoint(addresses)


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("John F. Quill spoke", "John Quill"),
        ("John Fenwick Quill spoke", "John Fenwick Quill"),
        ("Ursula von der Heide", "Ursula Heide"),
        ("Prof. Dr. van Houten and Mr J. R. Quill", "Houten Quill"),
        ("María Ruiz López", "María Ruiz López"),
        ("Иван Петрович Сидоров", "Иван Петр Сидор"),
        ("Hello, my name is Wren Quill. Wren waves", "Wren Quill Wren"),
        ("Mr Quill Mrs Wren", "Quill Wren"),
        ("My name is on the list. John is here. Then de Vries left", ""),
    ],
)
def test_detects_all_parts_of_multipart_names(text, parts):
    assert [
        text[mention.start : mention.end] for mention in find_mentions(text)
    ] == parts.split()


def test_unknown_names_preserve_gendered_suffixes(spark):
    female_text, male_text, patronymic_text = pseudonymise_texts(
        spark, ["Mrs Zelda van Quill", "Me llamo Rufino", "Меня зовут Вера Львовна"]
    )
    assert re.fullmatch(r"Mrs \w{4}a van \w{5}", female_text) and re.fullmatch(
        r"Me llamo \w{5}o", male_text
    )
    assert re.fullmatch(r"Меня зовут \w{3}а \w{3}овна", patronymic_text)
    assert not re.search(
        "Zeld|Quill|Rufin|Вер|Льв", female_text + male_text + patronymic_text
    )
    stems = [
        generate_surrogate(bytes([key]), "surname", "quince", 0) for key in range(200)
    ]
    assert all(stem_length(stem) == len(stem) for stem in stems)


def test_email_local_part_matches_name_surrogate(spark):
    name, email = pseudonymise_texts(spark, ["Иван Сидоров", "иван.сидоров7@пример.рф"])
    assert (
        re.fullmatch(rf"{name.lower().replace(' ', '[.]')}\d@\w{{6}}\.рф", email)
        and "сидор" not in email
    )
    assert all(
        generate_surrogate(bytes([key]), "email", "john.quill@example.org", 0).isascii()
        for key in range(200)
    )


def test_address_surrogate_preserves_only_generic_words(spark):
    texts = [
        "Write to 221 Quill Street.",
        "Finkenstr. 14",
        "Kieler Straße 3",
        "12 rue de la Marmotte",
    ]
    patterns = [
        r"Write to \d{3} \w{5} Street\.",
        r"\w{6}str\. \d\d",
        r"\w{6} Straße \d",
        r"\d\d rue de la \w{8}",
    ]
    result = pseudonymise_texts(spark, texts)
    assert all(map(re.fullmatch, patterns, result)) and not re.search(
        "Quill|Finken|Kieler|Marmotte", " ".join(result)
    )


def test_birth_dates_are_permuted_within_decade(spark):
    days = [str(date(1980, 1, 1) + timedelta(n)) for n in range(3653)]
    surrogates = [generate_surrogate(KEY, "birth_date", day, 0) for day in days]
    assert sorted(surrogates) == days and all(map(str.__ne__, days, surrogates))

    day = date.fromisoformat(surrogates[days.index("1984-03-25")])
    cases = {
        "DOB: 1984-03-25": f"DOB: {day}",
        "geboren am 25.3.1984": f"geboren am {day.day}.{day.month}.{day.year}",
        "born 25/03/1984": f"born {day:%d/%m/%Y}",
        "Born on March 25, 1984.": f"Born on {day:%B} {day.day}, {day.year}.",
        "built 1984-03-25, born 1984-02-30": "built 1984-03-25, born 1984-02-30",
    }
    assert pseudonymise_texts(spark, list(cases)) == list(cases.values())
