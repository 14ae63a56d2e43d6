"""Columns, keys and foreign keys of the twelve base tables."""

from dataclasses import dataclass

from deedworks.model.entities import (
    DISPOSITION_KEY,
    SALE_KEY,
    SALE_PARCEL_KEY,
    UNIT_KEY,
)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to ``parent`` by its natural key; ``takes`` lists the columns inherited from it."""

    parent: str
    takes: tuple[str, ...] = ()
    optional: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Definition of a base table.

    ``key`` is the natural key and ``id`` the surrogate key. ``claim``, if set, is a proper subset of
    the key on which loads are first-write-wins. For example, a later load can't add land to a sale
    parcel that already has land rows.
    """

    key: tuple[str, ...]
    columns: tuple[str, ...]
    id: str | None = None
    links: tuple[ForeignKey, ...] = ()
    claim: tuple[str, ...] | None = None

    @property
    def id_columns(self) -> list[str]:
        """The table's surrogate key column, if any, followed by those of its parents."""
        own_ids = [self.id] if self.id else []
        return own_ids + [TABLES[fk.parent].id for fk in self.links]

    @property
    def lies_with_sale(self) -> bool:
        """Whether rows are stored under their sale's department rather than that of their source lines."""
        return any("coddep" in fk.takes for fk in self.links)

    @property
    def carrier(self) -> str | None:
        """The first parent table, if any, that inherits the sale's department and date columns."""
        return next(
            (
                fk.parent
                for fk in self.links
                if _SALE_FK_WITH_DATES in TABLES[fk.parent].links
            ),
            None,
        )


_PERIOD_COLUMNS = ("datemut", "anneemut", "moismut")
_PARCEL_COLUMNS = ("codcomm", "prefsect", "nosect", "noplan")
_ADDRESS_COLUMNS = (
    "novoie",
    "btq",
    "typvoie",
    "codvoie",
    "voie",
    "codepostal",
    "commune",
)
_SALE_ATTRIBUTES = ("idopendata", "idnatmut", "libnatmut", "codservch", "refdoc")
_UNIT_ATTRIBUTES = (
    "idloc_reel",
    "identloc",
    "codtyploc",
    "libtyploc",
    "nbpprinc",
    "sbati",
)
_UNIT_SOURCE_LINE_EXPRS = ("file_name AS unit_file", "no_ligne AS unit_ligne")

# Most rows are stored under their sale's department, even if their source line has a different one.
_SALE_FK = ForeignKey("mutation", ("coddep",))
_SALE_FK_WITH_DATES = ForeignKey("mutation", ("coddep", *_PERIOD_COLUMNS))
_SALE_PARCEL_FK = ForeignKey("disposition_parcelle")

TABLES = {
    "mutation": TableSpec(
        id="idmutation",
        key=SALE_KEY,
        columns=(*SALE_KEY, *_SALE_ATTRIBUTES, *_PERIOD_COLUMNS, "coddep"),
    ),
    "mutation_article_cgi": TableSpec(
        key=(*SALE_KEY, "artcgi"),
        columns=(*SALE_KEY, "artcgi", "ordarticgi", "libartcgi", "coddep"),
        links=(_SALE_FK,),
    ),
    "disposition": TableSpec(
        id="iddispo",
        key=DISPOSITION_KEY,
        columns=(*DISPOSITION_KEY, "valeurfonc", "nblot", "coddep"),
        links=(ForeignKey("mutation"),),
    ),
    "parcelle": TableSpec(
        id="idparcelle",
        key=("idpar",),
        columns=("idpar", "coddep", *_PARCEL_COLUMNS),
    ),
    "disposition_parcelle": TableSpec(
        id="iddispopar",
        key=SALE_PARCEL_KEY,
        columns=(
            *SALE_PARCEL_KEY,
            "coddep",
            *_PERIOD_COLUMNS,
            "codinsee",
            *_PARCEL_COLUMNS,
        ),
        links=(
            _SALE_FK_WITH_DATES,
            ForeignKey("disposition"),
            ForeignKey("parcelle", _PARCEL_COLUMNS),
        ),
    ),
    "adresse": TableSpec(
        id="idadresse",
        key=("idadrinvar",),
        columns=("idadrinvar", *_ADDRESS_COLUMNS, "coddep"),
    ),
    "local": TableSpec(
        id="iddispoloc",
        key=UNIT_KEY,
        columns=(
            "file_name",
            "no_ligne",
            *UNIT_KEY,
            *_UNIT_ATTRIBUTES,
            "coddep",
            *_PERIOD_COLUMNS,
        ),
        links=(_SALE_FK_WITH_DATES, _SALE_PARCEL_FK),
    ),
    "volume": TableSpec(
        id="iddispovol",
        key=(*SALE_PARCEL_KEY, "novolume"),
        columns=(*SALE_PARCEL_KEY, "novolume", "coddep"),
        links=(_SALE_FK, _SALE_PARCEL_FK),
    ),
    "suf": TableSpec(
        id="iddisposuf",
        key=(*SALE_PARCEL_KEY, "idsufinvar"),
        columns=(
            *SALE_PARCEL_KEY,
            "idsufinvar",
            "nbsufidt",
            "sterr",
            "natcult",
            "natcultspe",
            "nodcnt",
            "coddep",
        ),
        links=(_SALE_FK, _SALE_PARCEL_FK),
        claim=SALE_PARCEL_KEY,
    ),
    "lot": TableSpec(
        id="iddispolot",
        key=(*SALE_PARCEL_KEY, "nolot", "scarrez", "idloc"),
        columns=(
            *SALE_PARCEL_KEY,
            "nolot",
            "scarrez",
            "idloc",
            "unit_file",
            "unit_ligne",
            "coddep",
        ),
        links=(
            _SALE_FK,
            _SALE_PARCEL_FK,
            ForeignKey("local", _UNIT_SOURCE_LINE_EXPRS, optional=True),
        ),
        claim=(*SALE_PARCEL_KEY, "nolot"),
    ),
    "adresse_dispoparc": TableSpec(
        key=(*SALE_PARCEL_KEY, "idadrinvar"),
        columns=("idadrinvar", *SALE_PARCEL_KEY, "coddep"),
        links=(_SALE_FK, _SALE_PARCEL_FK, ForeignKey("adresse")),
    ),
    "adresse_local": TableSpec(
        key=(*UNIT_KEY, "idadrinvar"),
        columns=("idadrinvar", *UNIT_KEY, "unit_file", "unit_ligne", "coddep"),
        links=(
            _SALE_FK,
            ForeignKey("local", _UNIT_SOURCE_LINE_EXPRS),
            ForeignKey("adresse"),
        ),
    ),
}


def get_inherited_columns(spec: TableSpec, with_ids: bool) -> dict[str, list[str]]:
    """Return the columns a table inherits from each parent, optionally including their surrogate keys.

    With ``with_ids``, the table's ``carrier`` must already be joined to its own parents. The sale's
    columns are then inherited through it, which saves a join.
    """
    inherited = {
        fk.parent: [*fk.takes, *[TABLES[fk.parent].id] * with_ids] for fk in spec.links
    }
    if with_ids and spec.carrier:
        inherited[spec.carrier] += inherited.pop("mutation")
    return {parent: columns for parent, columns in inherited.items() if columns}
