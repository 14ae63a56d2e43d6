"""Normalize administrative codes by zero-padding, so all variants of a code map to the same identifier."""

from pyspark.sql import DataFrame

# Overseas departments have a three-character code and two-character commune numbers.
_IS_OVERSEAS = "(startswith(code_departement, '97') AND length(code_departement) = 3)"
DEPARTMENT = f"if({_IS_OVERSEAS}, code_departement, lpad(code_departement, 2, '0'))"

# The registry's natural key for a deed; null in open data, which lacks one or both codes.
DEED_ID = "concat(code_service_ch, '_', reference_document)"

# In communes that have districts, units are numbered per district.
_UNIT_LOCATION_CODE = f"""CASE
    WHEN prefsect = '000' THEN codcomm
    WHEN NOT {_IS_OVERSEAS} THEN prefsect
    WHEN length(prefixe_de_section) < 2 THEN '00'
    ELSE right(prefixe_de_section, 2)
END"""

# EPSG codes of the official map projections: one per overseas department, plus the default.
OVERSEAS_SRIDS = {"971": 32620, "972": 32620, "973": 2972, "974": 2975}
MAINLAND_SRID = 2154


def zero_pad(expr: str, width: int | str) -> str:
    """Return SQL that left-pads ``expr`` with zeros or truncates it to ``width``, treating null as empty."""
    return f"lpad(coalesce({expr}, ''), {width}, '0')"


def extract_department(code: str) -> str:
    """Return SQL that extracts the department prefix from a commune code or parcel id."""
    return f"left({code}, if(startswith({code}, '97'), 3, 2))"


def get_department_srid(department: str) -> str:
    """Return SQL that maps a department to the EPSG code of its cadastre's projection."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {srid}" for code, srid in OVERSEAS_SRIDS.items()
    )
    return f"CASE {department} {when_clauses} ELSE {MAINLAND_SRID} END"


def with_department(lines_df: DataFrame) -> DataFrame:
    """Add ``coddep``, the zero-padded department code, which is null if the department is missing."""
    return lines_df.selectExpr("*", f"{DEPARTMENT} AS coddep")


def filter_with_department(lines_df: DataFrame) -> DataFrame:
    """Drop lines with a null department, which cannot be loaded, and add ``coddep`` to the rest."""
    return with_department(lines_df.filter("code_departement IS NOT NULL"))


def with_parcel_codes(lines_df: DataFrame) -> DataFrame:
    """Add the zero-padded parcel id components, the commune code and the parcel id. Requires ``coddep``."""
    padded_df = lines_df.selectExpr(
        "*",
        f"{zero_pad('code_commune', f'if(coddep IS NULL OR {_IS_OVERSEAS}, 2, 3)')} AS codcomm",
        f"{zero_pad('prefixe_de_section', 3)} AS prefsect",
        f"{zero_pad('section', 2)} AS nosect",
        f"{zero_pad('no_plan', 4)} AS noplan",
    )
    return padded_df.selectExpr(
        "*",
        "concat(coddep, codcomm) AS codinsee",
        "concat(coddep, codcomm, prefsect, nosect, noplan) AS idpar",
    )


def with_normalized_codes(lines_df: DataFrame) -> DataFrame:
    """Add the ``with_parcel_codes`` columns, the zero-padded postcode and the registry's unit identifier."""
    return with_parcel_codes(lines_df).selectExpr(
        "*",
        "lpad(code_postal, 5, '0') AS codepostal",
        f"concat(coddep, {_UNIT_LOCATION_CODE}, lpad(identifiant_local, 7, '0')) AS idloc_reel",
    )
