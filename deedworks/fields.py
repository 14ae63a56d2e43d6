"""Schemas and field groups for delivery file lines."""

# Source fields in file order, mapped to their staged data types. Prices and floor areas
# remain strings because their exact formatting is part of a sale's fingerprint.
SOURCE_FIELDS = {
    "code_service_ch": "string",
    "reference_document": "string",
    "art_cgi_1": "string",
    "art_cgi_2": "string",
    "art_cgi_3": "string",
    "art_cgi_4": "string",
    "art_cgi_5": "string",
    "no_disposition": "int",
    "date_mutation": "date",
    "nature_mutation": "string",
    "valeur_fonciere": "string",
    "no_voie": "int",
    "b_t_q": "string",
    "type_de_voie": "string",
    "code_voie": "string",
    "voie": "string",
    "code_postal": "string",
    "commune": "string",
    "code_departement": "string",
    "code_commune": "string",
    "prefixe_de_section": "string",
    "section": "string",
    "no_plan": "string",
    "no_volume": "string",
    "lot_1": "string",
    "carrez_1": "string",
    "lot_2": "string",
    "carrez_2": "string",
    "lot_3": "string",
    "carrez_3": "string",
    "lot_4": "string",
    "carrez_4": "string",
    "lot_5": "string",
    "carrez_5": "string",
    "nombre_de_lots": "int",
    "code_type_local": "int",
    "type_local": "string",
    "identifiant_local": "string",
    "surface_reelle_bati": "int",
    "nombre_pieces_principales": "int",
    "nature_culture": "string",
    "nature_culture_speciale": "string",
    "surface_terrain": "int",
}

# Staged line schema: ingestion metadata followed by the source fields.
STAGED_LINE_FIELDS = {
    "file_name": "string",
    "no_ligne": "bigint",
    "received_at": "timestamp",
    **SOURCE_FIELDS,
}

# Schema of a raw, unvalidated text line as archived by an ingestion service.
INBOX_LINE_FIELDS = {
    "file_name": "string",
    "byte_offset": "bigint",
    "received_at": "timestamp",
    "line_text": "string",
}

# Each line holds up to five tax articles and five co-ownership lots.
SLOTS = range(1, 6)
ARTICLE_FIELDS = tuple(f"art_cgi_{slot}" for slot in SLOTS)
LOT_FIELDS = tuple(f"lot_{slot}" for slot in SLOTS)

REGISTRY_FIELDS = ("code_service_ch", "reference_document")
PARCEL_FIELDS = (
    "code_departement",
    "code_commune",
    "prefixe_de_section",
    "section",
    "no_plan",
)
ADDRESS_FIELDS = (
    "no_voie",
    "b_t_q",
    "code_voie",
    "type_de_voie",
    "voie",
    "code_postal",
    "commune",
)
LAND_FIELDS = ("nature_culture", "nature_culture_speciale", "surface_terrain")
UNIT_FIELDS = ("code_type_local", "surface_reelle_bati", "nombre_pieces_principales")


def to_ddl_schema(fields: dict[str, str]) -> str:
    """Convert a mapping of field names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def select_staged_fields(*names: str) -> dict[str, str]:
    """Return the subset of the staged line schema for the given field names."""
    return {name: STAGED_LINE_FIELDS[name] for name in names}
