"""Tests for line-level code normalization, derived columns and raw text parsing."""

import csv

from hypothesis import settings

from deedworks.functions.codes import with_normalized_codes, with_department
from deedworks.functions.values import with_derived_columns
from tests.builders import make_line, piece, collect_sorted_rows, staged, unit_fields


def test_codes_are_padded_and_truncated(spark):
    lines = [
        make_line(code_departement="6", code_postal="6000", identifiant_local="42"),
        make_line(
            code_departement="971",
            code_commune="123",
            prefixe_de_section="345",
            identifiant_local="1",
        ),
        make_line(
            code_departement="974",
            prefixe_de_section="5",
            identifiant_local="123456789",
        ),
        make_line(
            code_departement="9712",
            prefixe_de_section="5",
            section="ABC",
            identifiant_local="",
        ),
        make_line(code_departement=None, identifiant_local="1"),
    ]
    normalized_df = with_normalized_codes(with_department(staged(spark, lines)))
    assert collect_sorted_rows(
        normalized_df, "no_ligne", "codcomm", "idpar", "codepostal", "idloc_reel"
    ) == [
        (1, "007", "060070000A0001", "06000", "060070000042"),
        (2, "12", "971123450A0001", None, "971450000001"),
        (3, "07", "974070050A0001", None, "974001234567"),
        (4, "007", "97007005AB0001", None, "970050000000"),
        (5, "07", None, None, None),
    ]


def test_only_plain_decimals_are_parsed_as_prices(spark):
    valid_prices = {
        "500": "500.00",
        "-1,5": "-1.50",
        "0012.34": "12.34",
        "9" * 13: "9" * 13 + ".00",
    }
    invalid_prices = dict.fromkeys(
        ["", "n/c", "1.250,00", "1,", ",5", "1,234", " 7", "7\n", "1e3", "9" * 14]
    )
    lines = with_derived_columns(
        staged(
            spark,
            [make_line(valeur_fonciere=text) for text in valid_prices | invalid_prices],
        )
    )
    assert (
        dict(collect_sorted_rows(lines, "valeur_fonciere", "string(price)"))
        == valid_prices | invalid_prices
    )


def test_composite_keys_preserve_empty_fields_and_land_classes_are_case_sensitive(
    spark,
):
    lines = [
        make_line(**piece("BT", 5), **unit_fields(1, None, 3), voie="V"),
        make_line(**piece("s", None)),
        make_line(),
    ]
    derived_df = with_derived_columns(staged(spark, lines))
    assert collect_sorted_rows(
        derived_df, "no_ligne", "address_key", "land_key", "unit_key", "nodcnt"
    ) == [
        (1, "$$$$V$$", "BT$$5", "1$$3", 5),
        (2, "$$$$$$", "s$$", "$$", None),
        (3, "$$$$$$", "$$", "$$", None),
    ]
