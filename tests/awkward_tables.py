"""Small synthetic input tables covering the edge cases that the schema allows.

Values have low cardinality, so deeds, parcels, units and fingerprints collide frequently.
Any field may be null, line number gaps are wide enough to cross chunk boundaries, codes contain
the delimiters used in composite keys, and some delivered lines are deliberately malformed.
"""

import random
from datetime import UTC, date, datetime
from itertools import cycle
from pathlib import Path

from deedworks.fields import SOURCE_FIELDS
from tests.builders import (
    HEADER,
    format_line,
    make_rectangle,
    wkb_multipolygon,
    wkb_point,
    wkb_polygon,
    write_tables,
)

# Maps raw (department, commune) values to the zero-padded commune code.
_COMMUNE_CODES = {
    ("22", "7"): "22007",
    ("6", "1"): "06001",
    ("06", "001"): "06001",
    ("2A", None): "2A000",
    ("971", "23"): "97123",
    ("97", "123"): "97123",
    ("974", "5"): "97405",
}
_SALE_DATES = [
    date(year, month, 28) for year in range(2019, 2023) for month in (2, 3, 12)
]
_NATURES = ["Vente"] * 6 + [
    "vente",
    "Vente en l'état futur d'achèvement",
    "Vente terrain à bâtir",
]
_EDGE_CASE_PRICES = [
    "500",
    "500,00",
    "500.0",
    "0",
    "-3,5",
    "1",
    "n/c",
    "1.250,00",
    " 7",
    "9999999999999,99",
]
_STREETS = ["DU PRÉ", "du pre", "DU  PRÉ", 'DU "PRÉ"', "A|B", "A$B", "\U0001f3e0", "Ａ"]
_LAND_USES = [
    "T",
    "TP",
    "P",
    "VE",
    "VI",
    "BT",
    "L",
    "CA",
    "E",
    "J",
    "AB",
    "AG",
    "CH",
    "S",
    "s",
    "T$",
]
_ARTICLES = ["a", "A", "691bis", "257-7-1*2", "unknown", None, None, None]
_STAGED_FILES = [
    "a.txt",
    "B.txt",
    "é.txt",
    "\U0001f3e0.txt",
    "Ａ.txt",
    "shared name.txt",
]
_INBOX_FILES = ["shared name.txt", "_under+score%20.txt", "é: [x]*.txt"]


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.deeds = [self._deed() for _ in range(260)]

    def _deed(self) -> list[dict]:
        pick = self.pick
        office, deed_number = pick(
            [("O", "1_2"), ("O_1", "2"), *[("O", str(pick(range(400))))] * 30]
        )
        common_fields = {
            "code_service_ch": office,
            "reference_document": deed_number,
            "date_mutation": pick(_SALE_DATES),
            "nature_mutation": pick(_NATURES),
            **{
                f"art_cgi_{slot}": pick(_ARTICLES)
                for slot in pick([(), (), (1,), (2, 3, 5)])
            },
        }
        location, lines = pick(list(_COMMUNE_CODES)), []
        for clause in pick([(1,)] * 6 + [(1, 2), (2, 1), (1, 1), (1, None)]):
            price = pick(
                [pick(_EDGE_CASE_PRICES), *[f"{pick(range(40, 90))}000,00"] * 4]
            )
            clause_fields = {"no_disposition": clause, "valeur_fonciere": price}
            location = pick([location] * 9 + [pick(list(_COMMUNE_CODES))])
            lines += [
                common_fields | clause_fields | fields
                for fields in self._parcel(*location)
            ]
        return [self._with_gaps(fields, 0.015) for fields in lines]

    def _parcel(self, department: str, commune: str | None) -> list[dict]:
        pick = self.pick
        parcel = {
            "code_departement": department,
            "code_commune": commune,
            "prefixe_de_section": pick([None] * 8 + ["000", "5", "1234"]),
            "section": pick(["A"] * 8 + ["a", "ABC"]),
            "no_plan": str(pick(range(12))),
            "no_volume": pick([None] * 20 + ["7", "07"]),
            "no_voie": pick([None, 1, 2]),
            "code_voie": pick([None, "0001"]),
            "voie": pick(_STREETS),
            "code_postal": pick([None, "6000", "123456"]),
        }
        units = [self._unit() for _ in range(pick([0, 0, 1, 1, 1, 2]))] * pick(
            [1] * 5 + [2, 3]
        )
        subparcels = [
            {
                "nature_culture": pick(_LAND_USES),
                "nature_culture_speciale": pick([None, None, "X", "$X"]),
                "surface_terrain": pick([0, 25, 35, 40, 60, 40_000, 999_999_999]),
            }
            for _ in range(pick([0, 1, 1, 2, 3]))
        ]
        subparcels += subparcels[: pick([0, 0, 0, 1])]
        return [
            parcel | unit | subparcel
            for subparcel in subparcels or [{}]
            for unit in units or [{}]
        ]

    def _unit(self) -> dict:
        pick = self.pick
        unit_type = pick([1, 1, 1, 2, 2, 3, 4, 5, None])
        lots = {
            f"lot_{slot}": pick("123")
            for slot in pick([(), (), (1,), (1, 2), (1, 2, 3, 4, 5)])
        }
        return lots | {
            "code_type_local": unit_type,
            "type_local": f"type {unit_type}",
            "identifiant_local": pick(["1", "1", "01", "123456789", None]),
            "surface_reelle_bati": pick([0, 8, 9, 10, *[50] * 6]),
            "nombre_pieces_principales": pick([None, -1, 0, 2, 3, 4, 7]),
            "nombre_de_lots": pick([len(lots), len(lots), 0, 7, -1]),
            "carrez_1": pick([None, "12,5", "12,50", "x"]),
        }

    def _with_gaps(self, fields: dict, null_rate: float) -> dict:
        retained_fields = {
            name: value
            for name, value in fields.items()
            if self.random.random() > null_rate
        }
        return retained_fields | {"date_mutation": fields["date_mutation"]}

    def delivery(
        self, deeds: list[list[dict]], num_deeds: int, is_registry: bool
    ) -> list[dict]:
        """Sample deeds with replacement, revise a few, and return their lines in registry or open-data format."""
        redacted_fields = (
            ()
            if is_registry
            else ("code_service_ch", "reference_document", "identifiant_local")
        )
        lines = []
        for deed in self.random.choices(deeds, k=num_deeds):
            if self.random.random() < 0.15:
                revision = {
                    "art_cgi_1": self.pick(_ARTICLES),
                    "valeur_fonciere": self.pick(_EDGE_CASE_PRICES),
                }
                deed = [self._with_gaps(fields | revision, 0.1) for fields in deed]
            lines += [fields | dict.fromkeys(redacted_fields) for fields in deed]
        return lines

    def deed_lines(self) -> list[dict]:
        rows = []
        for file_name, is_registry in zip(_STAGED_FILES, cycle([True, False])):
            line_number = self.pick([-9_000, 1])
            month = self.pick([1, 1, 6, 12])
            for fields in self.delivery(self.deeds[:220], 60, is_registry):
                line_number += self.pick([1, 1, 1, 2, 30_000])
                received_at = datetime(2024, month, self.pick([1, 2]), tzinfo=UTC)
                rows.append(
                    fields
                    | {
                        "file_name": file_name,
                        "no_ligne": line_number,
                        "received_at": received_at,
                    }
                )
        self.random.shuffle(rows)
        return rows

    def inbox_lines(self) -> list[tuple]:
        regional_deeds = [
            deed
            for deed in self.deeds
            if deed[0].get("code_departement") in ("22", "6", "971")
        ]
        regional_deeds += [
            [fields | {"code_service_ch": "NEW"} for fields in deed]
            for deed in regional_deeds[:40]
        ]
        files = {
            file_name: [
                HEADER,
                *map(format_line, self.delivery(regional_deeds, 25, is_registry)),
            ]
            for file_name, is_registry in zip(_INBOX_FILES, cycle([True, False]))
        }
        valid_line = format_line(
            {"date_mutation": date(2024, 2, 29), "code_departement": "22", "voie": "V"}
        )
        files |= {
            "quotes.txt": [
                "",
                valid_line.replace("V", '"a|""b"c"d'),
                valid_line.replace("V", '""'),
                valid_line + '"5',
            ],
            "blank.txt": [HEADER, valid_line, "", valid_line + "|"],
            "open quote.txt": [HEADER, valid_line.replace("V", '"V')],
            "dates.txt": [
                HEADER,
                valid_line,
                valid_line.replace("2024", "2023"),
                valid_line.replace("/02", "/2"),
            ],
            "integers.txt": [
                HEADER,
                valid_line + "-999999999",
                valid_line + "1234567890",
                valid_line + "٣",
            ],
            "header only.txt": [HEADER],
            "ignored.TXT": [HEADER, "x"],
        }
        received_at = datetime(2025, 1, 1, tzinfo=UTC)
        rows = [
            (file_name, 20_000_000 * index, received_at, line)
            for file_name, lines in files.items()
            for index, line in enumerate(lines)
        ]
        self.random.shuffle(rows)
        return rows

    def parcel_shapes(self) -> list[tuple]:
        rows = []
        for index, commune in enumerate(sorted(set(_COMMUNE_CODES.values()))):
            commune_srid = {"971": 32620, "974": 2975}.get(commune[:3], 2154)
            for number in [*range(11), *self.random.sample(range(11), 3)]:
                x = 800 * index + 200 * (number % 4) - 400
                y = 200 * (number // 4) - 200
                square = make_rectangle(x, y, 200, 200)[:: self.pick([1, -1])]
                geometry = self.pick(
                    [
                        *[wkb_polygon(square)] * 6,
                        wkb_polygon(square, make_rectangle(x + 10, y + 10, 150.5, 150)),
                        wkb_multipolygon(
                            wkb_polygon(square),
                            wkb_polygon(make_rectangle(x + 200, y, 200, 200)),
                        ),
                        None,
                    ]
                )
                point = self.pick(
                    [
                        *[wkb_point(x + 100, y + 100)] * 6,
                        wkb_point(800 * index, 0),
                        None,
                    ]
                )
                srid = self.pick([*[commune_srid] * 12, 4326, None])
                rows.append((f"{commune}0000A{number:04d}", srid, point, geometry))
        return [*rows, (None, 2154, wkb_point(0, 0), None)]


def write(folder: Path, seed: int) -> str:
    """Generate the tables from ``seed`` and write them to ``folder``."""
    generator = _EdgeCaseDataGenerator(seed)
    sql_types = {"string": "varchar(3)", "int": "integer", "date": "date"}
    return write_tables(
        folder,
        deed_lines=generator.deed_lines(),
        inbox_lines=generator.inbox_lines(),
        parcel_shapes=generator.parcel_shapes(),
        field_dictionary=[
            (
                name,
                position,
                (
                    "numeric"
                    if name.startswith(("valeur", "carrez"))
                    else sql_types[data_type]
                ),
                None,
            )
            for position, (name, data_type) in enumerate(SOURCE_FIELDS.items())
        ],
        lookup_lines=[
            *(
                ("land_uses.csv", line)
                for line in ("T|new", "t|b", "t|a|c", "N|", "|x", "none", "")
            ),
            ("unit_types.csv", "9|ignored"),
        ],
    )
